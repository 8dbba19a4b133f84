"""Shared test helpers and synthetic tables."""
