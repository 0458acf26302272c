"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_datetime(epoch_seconds: Column) -> Column:
    """The UTC wall-clock time of ``epoch_seconds`` as ``timestamp_ntz``.

    Adding seconds to a zone-less epoch keeps the result identical in every
    session time zone, unlike casting ``timestamp_seconds``.
    """
    return F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def utc_year(epoch_seconds: Column) -> Column:
    """The UTC calendar year of ``epoch_seconds``."""
    return F.year(utc_datetime(epoch_seconds))
