"""Claims on shared work, kept as small files that any number of runs can see.

A claimant puts a file of its own beside those of others, waits until files made at
the same moment must be visible, and looks who came first. That needs nothing but
consistent listings and one clock for modification times, so it works on file systems
without atomic creation, too. A claim that is older than ``lease`` counts as left
behind by a run that died; make it longer than any run takes.
"""

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from barledger.sources import fs

LEASE = dt.timedelta(days=1)


class Claims:
    """The claims of one run under ``root``."""

    def __init__(self, spark: SparkSession, root: str, lease: dt.timedelta = LEASE, settle: float = 0.25):
        self.spark, self.root, self.lease, self.settle = spark, root, lease, settle
        self.name = uuid.uuid4().hex

    def _first(self, folder: str) -> bool:
        """Whether this run made the oldest file in ``folder`` that is still within its lease."""
        files = fs.list_times(self.spark, f"{self.root}/{folder}")
        oldest = files[self.name] - self.lease.total_seconds()
        return self.name == min((made, name) for name, made in files.items() if made >= oldest)[1]

    def take(self, folders: Iterable[str]) -> list[str]:
        """Those of ``folders`` that no other run has claimed; they now belong to this one."""
        folders = list(folders)
        for folder in folders:
            fs.touch(self.spark, f"{self.root}/{folder}/{self.name}")
        time.sleep(self.settle)
        won = [f for f in folders if self._first(f)]
        for folder in set(folders) - set(won):
            self.drop(folder)
        return won

    def drop(self, folder: str) -> None:
        """Give up this run's own claim."""
        fs.delete_tree(self.spark, f"{self.root}/{folder}/{self.name}")

    @contextmanager
    def turn(self, folder: str = "turn") -> Iterator[None]:
        """Wait until all runs that asked before are through, then hold the turn."""
        fs.touch(self.spark, f"{self.root}/{folder}/{self.name}")
        try:
            time.sleep(self.settle)
            while not self._first(folder):
                time.sleep(self.settle)
            yield
        finally:
            self.drop(folder)
