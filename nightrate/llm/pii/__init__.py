"""PII detection and redaction using regex patterns, plus a span model for what they miss."""
