"""Resumable multi-step workflows that checkpoint their results to a working directory."""
