"""Fault injection that fails a job after a batch is written but before it is committed."""

from contextlib import contextmanager
from unittest.mock import patch

from twinsift.sources import stored_tables
from twinsift.sources.files import write_text


class InjectedFailure(Exception):
    pass


@contextmanager
def failing_commit(table_name: str):
    def write_or_fail_commit(spark, path, text):
        if f"/{table_name}/_committed/" in path:
            raise InjectedFailure(path)
        write_text(spark, path, text)

    with patch.object(stored_tables, "write_text", write_or_fail_commit):
        yield
