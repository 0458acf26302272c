"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_row(frames: list[DataFrame], value_type: str = "bigint") -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row.

    Each frame is stacked into ``(name, value)`` rows, the stacks are appended
    and one global pivot turns them back into columns, so no cross join is
    needed to combine independent aggregates.
    """
    names: list[str] = []
    stacks = []
    for frame in frames:
        cols = frame.columns
        names.extend(cols)
        stacks.append(
            frame.select(*[F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
                [], cols, "name", "value"
            )
        )
    stacked = reduce(DataFrame.unionByName, stacks)
    return stacked.groupBy().pivot("name", names).agg(F.first("value")).select(*names)


def first_value(frame: DataFrame) -> object:
    """The single value of a one-row, one-column aggregate, fetched to the driver."""
    row = frame.first()
    return None if row is None else row[0]


def nan_to_null(col: Column) -> Column:
    """Replace NaN by null so that aggregates treat both as missing."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def global_row_number(
    df: DataFrame,
    order: list[Column],
    persist: Callable[[DataFrame, str], DataFrame],
    name: str,
    stage: str,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` over the whole table.

    A window without a partition would sort everything in one task.  Instead
    the table is range-partitioned and sorted, each row's position inside its
    partition comes from ``monotonically_increasing_id`` and the partitions'
    offsets from a prefix sum over one count per partition.  ``order`` must be
    a total order.  The sorted table is written through ``persist(df, stage)``
    first, because range boundaries come from sampling and must not change
    between the two reads.
    """
    staged = persist(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        ),
        stage,
    )
    offsets = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    # one row per partition, so an unpartitioned window here is cheap
    offsets = offsets.select(
        "_pid", (F.sum("_rows").over(Window.orderBy("_pid")) - F.col("_rows")).alias("_offset")
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        staged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + local + 1)
        .drop("_pid", "_mid", "_offset")
    )
