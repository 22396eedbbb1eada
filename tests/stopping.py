"""Fault injection that simulates an application crash at a chosen table write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from packhouse.sources.stored_table import StoredTable


@contextmanager
def stopped_at(table: str, *, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the write to `table` and assert that the enclosed job raises it."""
    original_write = StoredTable.write

    def write_with_failure(self: StoredTable, *args, **kwargs) -> None:
        should_fail = self.path.endswith(f"/{table}")
        if after_writing or not should_fail:
            original_write(self, *args, **kwargs)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(StoredTable, "write", write_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
