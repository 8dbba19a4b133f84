"""Price model training jobs."""
