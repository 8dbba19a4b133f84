"""Jobs for runs, model versions and dataset versions, with reference SQL for their results."""
