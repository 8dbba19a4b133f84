"""Upload and delivery ingestion jobs and their reference SQL queries."""
