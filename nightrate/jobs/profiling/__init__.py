"""Data profiling jobs and their reference SQL queries."""
