"""Fault injection helpers that simulate a job crashing at a chosen point."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from perkwise.sources.batch_tables import BatchLog


class Outage(Exception):
    """Simulated job failure injected by a test."""


@contextmanager
def outage_after(writes: int | None, only_results: bool = False):
    """Raise ``Outage`` right after ``writes`` batch commits, counting only keyed tables if ``only_results`` is set."""
    original_append = BatchLog.append
    commit_counter = count(1)

    def append_then_fail(log, batch_id, df, *label_args):
        original_append(log, batch_id, df, *label_args)
        if (label_args or not only_results) and next(commit_counter) == writes:
            raise Outage

    with patch.object(BatchLog, "append", append_then_fail):
        yield
