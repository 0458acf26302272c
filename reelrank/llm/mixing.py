"""Mix sources to target weights by distributed prefix sums over a random order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.storage import written
from reelrank.llm.text import WORD

RANGE_BITS = 14


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Word targets for each source of ``sizes(source, source_size)``.

    Sources in code point order, null last, take ``weights`` in turn and divide
    ``share`` times all words by weight.  No target passes ``most`` times its
    source's words; what is above goes to the others by weight.  This holds one
    row for each source, not for each document.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("place"), F.lit(len(weights))) + 1)
    ranked = sizes.withColumn("place", F.row_number().over(order) - 1).withColumn("weight", pick)
    # The sources that fill up are those with the least room for their weight.
    room = (F.lit(most) * F.col("source_size") / F.col("weight")).alias("room")
    filling = Window.orderBy("room", "place")
    past = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.lit(share) * F.sum("source_size").over(everything)
        - F.lit(most) * F.coalesce(F.sum("source_size").over(past), F.lit(0))
    ) / F.sum("weight").over(rest)
    levels = ranked.select("*", room).withColumn("level", level)
    # The water level is that of the first source that does not fill up.
    open_level = F.min(F.when(F.col("level") < F.col("room"), F.struct("room", "place", "level"))).over(everything)
    target = F.least(
        F.lit(most) * F.col("source_size"),
        F.coalesce(open_level["level"] * F.col("weight"), F.lit(most) * F.col("source_size")),
    )
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Choose how many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  The result has one row
    for each input row: ``doc_id, source, size, source_size, target, taken``,
    and the columns of ``docs`` named in ``keep``.
    A document's place within its source is a hash of its ``doc_id`` and
    ``seed``, or of its text where it has no id.  Whole epochs take every
    document; the last, partial epoch takes documents in that order and cuts the
    one that crosses the budget.

    Places are split into ranges.  Sums of ranges show in which range of a source
    the budget ends; only the documents of that range are put in order, and all
    others stay where they are.  Null texts have size 0, null sources form a
    source of their own, repeated rows count each time, and an empty table gives
    an empty result.  The same rows give the same mix.
    """
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    sized = docs.select(
        F.struct("doc_id", "source", *keep).alias("row"),
        F.col("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        place.alias("place"),
        F.struct("doc_id", F.xxhash64("text")).alias("tie"),
    ).withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    ranges = written(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.round(F.col("target")).cast("long") - F.col("epochs") * F.col("source_size")
    targets = written(targets.withColumn("epochs", epochs.cast("long")).withColumn("budget", budget))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("words_before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    ends = (
        ranges.join(targets, same(ranges, targets)).drop(targets["source"])
        .where("words_before + range_size > budget")
        .groupBy("source").agg(F.min(F.struct("range", "words_before")).alias("end"))
    )
    # One row for each source. Without an end, the budget takes the whole source once more.
    cuts = written(targets.join(ends, same(targets, ends), "left").drop(ends["source"]))
    placed = sized.join(F.broadcast(cuts), same(sized, cuts)).drop("source")
    ends_here = F.coalesce(F.col("range") == F.col("end.range"), F.lit(False))
    within = Window.partitionBy("row.source").orderBy("place", "tie", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("end.words_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    cut = placed.where(ends_here).withColumn("before", before)
    cut = cut.withColumn("last", F.greatest(F.lit(0), F.least(F.col("size"), F.col("budget") - F.col("before"))))
    past = F.coalesce(F.col("range") > F.col("end.range"), F.lit(False))
    whole = placed.where(~ends_here).withColumn("last", F.when(past, 0).otherwise(F.col("size")))
    return whole.unionByName(cut.drop("before")).select(
        "row.*", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("last")).cast("long").alias("taken")
    )
