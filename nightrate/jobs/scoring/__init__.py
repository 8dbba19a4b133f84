"""Model scoring and evaluation jobs, with reference SQL for their results."""
