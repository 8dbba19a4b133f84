"""Prepare a text corpus for language model training: filter, deduplicate, redact and pack.

Operators take a DataFrame of documents and the names of their input columns. Null text is always
treated as empty. Output columns overwrite existing columns of the same name, and temporary
columns never collide with the caller's.
"""
