"""A streamed upsert table kept as a compacted base plus one delta per micro-batch.

Rewriting the whole table for every micro-batch would cost the table's size per
batch.  Instead each batch writes only its own rows, already reduced to one per
key, to ``deltas/batch_id=<n>``, and every ``compact_every`` batches the base
is rebuilt from the previous base and the deltas since it, as version
``n + 1`` of a :class:`~reelrank.plans.storage.VersionedTable` (version ``v``
covers batches ``< v``).  Readers combine the current base with the deltas
that follow it.

This is exact because the combine step keeps, per key, the maximum of an
ordering struct: the maximum does not depend on how rows are grouped or in what
order batches arrive, and a replayed batch overwrites its own delta with the
same rows.  Write cost per batch is the batch's size; the base is rewritten
once per ``compact_every`` batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.storage import VersionedTable, hadoop_path

COMPACT_EVERY = 8
TABLE = "rows"


class CompactedUpsert:
    """Deltas per micro-batch and a periodically compacted base under ``path``.

    ``combine(df)`` must reduce any union of rows to one row per key (a
    maximum per key); ``seed()`` gives the rows before the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        seed: Callable[[], DataFrame],
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.combine = combine
        self.seed = seed
        self.compact_every = compact_every
        self.base = VersionedTable(spark, f"{self.path}/base")

    def _delta_path(self, batch_id: int) -> str:
        return f"{self.path}/deltas/batch_id={batch_id}"

    def _delta_ids(self, start: int) -> list[int]:
        """Ids ``>= start`` of completely written deltas."""
        p, fs = hadoop_path(self.spark, f"{self.path}/deltas")
        if not fs.exists(p):
            return []
        ids = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("batch_id=") and name[9:].isdigit():
                batch_id = int(name[9:])
                if batch_id >= start and fs.exists(status.getPath().suffix("/_SUCCESS")):
                    ids.append(batch_id)
        return sorted(ids)

    def _layers(self) -> tuple[DataFrame, list[int]]:
        version = self.base.current()
        base = self.seed() if version is None else self.base.read(TABLE, version)
        return base, self._delta_ids(version or 0)

    def _union(self, base: DataFrame, ids: list[int]) -> DataFrame:
        if not ids:
            return base
        deltas = self.spark.read.parquet(*[self._delta_path(i) for i in ids]).select(*base.columns)
        return base.unionByName(deltas)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write batch ``batch_id``'s rows as its delta, then compact when due."""
        self.combine(rows).write.mode("overwrite").parquet(self._delta_path(batch_id))
        target = batch_id + 1
        if target % self.compact_every:
            return
        current = self.base.current()
        if current is not None and current >= target:
            return  # a replayed batch whose compaction is already committed
        base, ids = self._layers()
        covered = [i for i in ids if i < target]
        self.base.publish_as(target, {TABLE: self.combine(self._union(base, covered))})

    def read(self) -> DataFrame:
        """The current rows: the base combined with every delta after it."""
        base, ids = self._layers()
        return self.combine(self._union(base, ids)) if ids else base
