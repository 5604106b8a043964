"""Sandboxed runs of the batch jobs. Each uses its own scratch folder and returns the job's output."""

from datetime import datetime

# Default to a fixed run time, so that two runs on the same data can be compared.
RUN_TIME = datetime(2025, 9, 15)
RUN_DATE = RUN_TIME.date()
