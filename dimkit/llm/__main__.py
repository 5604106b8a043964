"""Command-line entry point: ``python -m dimkit.llm <plan> <corpus folder>``."""

from dimkit.cli import main
from dimkit.llm.plans import PLANS

if __name__ == "__main__":
    main(commands=PLANS)
