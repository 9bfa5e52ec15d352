"""A keyed table maintained by merges, stored as Parquet snapshots.

Each merge writes a complete new snapshot ``versions/v=N__BATCH``. Spark's
output committer writes ``_SUCCESS`` only when the whole snapshot is in
place, and that file is the commit: the current table is the committed
snapshot with the highest N. An interrupted merge therefore leaves the table
as it was, and a batch that already has a committed snapshot is skipped,
which makes re-applying it a no-op. The committed snapshot names are the
record of applied batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^v=(\d{8})__(.+)$")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: dict[str, int] | None = None

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root + "/versions")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _scan(self) -> dict[str, int]:
        if self._committed is None:
            path, fs = self._fs()
            found: dict[str, int] = {}
            if fs.exists(path):
                jvm = self.spark._jvm
                for status in fs.listStatus(path):
                    m = _NAME.match(status.getPath().getName())
                    if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                        found[m.group(2)] = int(m.group(1))
            self._committed = found
        return self._committed

    def applied_batches(self) -> list[str]:
        """Names of the committed batches, in commit order."""
        committed = self._scan()
        return sorted(committed, key=committed.get)

    def version(self) -> int:
        return max(self._scan().values(), default=0)

    def _path(self, version: int, batch: str) -> str:
        return f"{self.root}/versions/v={version:08d}__{batch}"

    def current(self) -> DataFrame | None:
        committed = self._scan()
        if not committed:
            return None
        batch = max(committed, key=committed.get)
        return self.spark.read.parquet(self._path(committed[batch], batch))

    def merge(self, batch: str, build: Callable[[DataFrame | None], DataFrame]) -> bool:
        """Commit ``build(current)`` as the next version unless ``batch`` is applied.

        Returns whether the batch was applied now.
        """
        if "/" in batch:
            raise ValueError(f"batch name {batch!r} may not contain '/'")
        if batch in self._scan():
            return False
        version = self.version() + 1
        build(self.current()).write.mode("overwrite").parquet(self._path(version, batch))
        self._committed[batch] = version
        return True
