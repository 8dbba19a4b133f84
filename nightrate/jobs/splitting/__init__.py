"""Dataset splitting jobs, with reference SQL for their results."""
