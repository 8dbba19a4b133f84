"""Data validation jobs, with reference SQL for their results."""
