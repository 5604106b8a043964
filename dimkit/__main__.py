"""Entry point for ``python -m dimkit``. See ``dimkit.cli``."""

from dimkit.cli import main

if __name__ == "__main__":
    main()
