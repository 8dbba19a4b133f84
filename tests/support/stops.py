"""Fault injection that fails a job after it writes files but before it commits them."""

from contextlib import contextmanager

import pytest

from nightrate.storage import tables


@contextmanager
def stopped_while_writing(table_name: str, after: int = 0):
    """Fail a write to the table once `after` writes have succeeded; expect the block to raise."""
    write_files = tables.write_files
    written_paths = []

    def write_then_fail(df, path, *options):
        write_files(df, path, *options)
        if f"/{table_name}/" in path:
            written_paths.append(path)
            if len(written_paths) > after:
                raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(tables, "write_files", write_then_fail)
        yield
