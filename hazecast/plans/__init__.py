"""Batch jobs that read inputs and keep stored tables up to date. Each is safe to rerun after an interruption."""
