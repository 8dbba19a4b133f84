"""DataFrame-to-DataFrame transformations. None of them assumes that a group fits in one task."""
