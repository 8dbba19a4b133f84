"""Feature engineering, random forests and stores for tracking trained models."""
