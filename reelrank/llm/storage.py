"""Tables written to the shared folder between the steps of one operator."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.plans.storage import hadoop_path
from reelrank.session import storage_root

#: Where the tables of this process lie that ``written`` made and that are still in use.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet under the session's shared folder and read it back.

    This ends the lineage: a lost executor costs the tasks that it ran, not the
    steps before.  Each call takes a folder of its own.
    """
    spark = frame.sparkSession
    path = f"{storage_root(spark)}/llm/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _paths[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``written`` made, after its last use.  Other frames are left alone."""
    path = _paths.pop(table, None)
    if path:
        folder, files = hadoop_path(table.sparkSession, path)
        files.delete(folder, True)


class HashFilter:
    """A filter of fixed size over 64-bit values: it lets through all of its own and few others.

    Its two megabytes go to every task, however many values it was built from.
    With very many values it lets more through, never less.
    """

    BITS = 24

    def __init__(self, values: DataFrame, column: str):
        place = F.shiftrightunsigned(F.col(column), 64 - self.BITS)
        words = (
            values.select(place.alias("place"))
            .groupBy(F.shiftright("place", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits"))
            .toArrow()
        )
        self.words = np.zeros(1 << (self.BITS - 6), np.uint64)
        self.words[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        """Whether each 64-bit value may be one of the filter's own."""
        place = values.view(np.uint64) >> np.uint64(64 - self.BITS)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
