"""Batch entry points. Each job takes its paths as arguments and can be rerun after an interruption."""
