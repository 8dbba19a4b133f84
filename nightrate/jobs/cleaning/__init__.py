"""Listing cleaning jobs and their reference SQL queries."""
