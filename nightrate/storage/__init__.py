"""Storage layer for job outputs. Outputs are append-only and never overwritten."""
