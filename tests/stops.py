"""Fault injection helpers that simulate a machine failure partway through a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from claimloom.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def _crash_before_write(number: int) -> Iterator[None]:
    write_counter = count(1)

    def inject_crash(write_fn: Callable) -> Callable:
        def write_or_crash(*args, **kwargs):
            if next(write_counter) >= number:
                raise SimulatedCrash
            return write_fn(*args, **kwargs)

        return write_or_crash

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("save", "parquet", "json", "text"):
            patch.setattr(
                DataFrameWriter,
                method_name,
                inject_crash(getattr(DataFrameWriter, method_name)),
            )
        patch.setattr(files, "rename", inject_crash(files.rename))
        yield


def run_with_crash_at_write(write_number: int, job: Callable[[], object]) -> bool:
    """Run the job with a crash injected before its ``write_number``-th write or rename. Return whether it crashed."""
    with _crash_before_write(write_number):
        try:
            job()
        except SimulatedCrash:
            return True
    return False
