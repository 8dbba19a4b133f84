"""Feature engineering jobs and their reference SQL queries."""
