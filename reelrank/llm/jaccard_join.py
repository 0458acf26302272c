"""Exact Jaccard join of word shingle sets: pivots, regions and recursive joins.

Two sets link when their Jaccard similarity is at least 3/4, a distance of at
most 1/4.  Unrelated documents are all at distance 1 from each other, so whole
documents can't divide a corpus.  The first pivots are therefore single
shingles.  Order all shingles by hash; the share of a set that comes before a
pivot is the set's distance to it.  By the triangle inequality two linked sets
both lie within 1/4 (plus a margin) of the first pivots that they share.  So
each set enters the regions of the pivots in that window, and no linked pair is
lost.  Sets that share too few pivots with others leave at once.

Each remaining region takes its most central document as pivot.  Distances to
it bound the other distances, and the sets that it leaves unlinked are joined
again by further pivots until one class is left or all pairs are settled.

A region too large for one task is cut into blocks that all get the pivot.  Then
the same happens between blocks: sets outside the largest class are the
next pivots and visit every block, first one for each class, then all that are
still apart.  A million near copies of one page thus meet one pivot each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.graph import components
from reelrank.llm.joins import drop_found
from reelrank.llm.storage import HashFilter, discard, written
from reelrank.llm.text import mix, shingle_sets

BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 21
VISITORS = 64
MARGIN = 24


def _margin(n):
    """Pivots that linked sets share beyond the window, for a set of ``n`` shingles."""
    return np.minimum(n - n // 4, MARGIN + n // 32)


def _set_key(shingles: np.ndarray) -> int:
    return int(np.add.reduce(mix(shingles), dtype=np.uint64).astype(np.int64))


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and key of each set, and its first pivots where the task meets the set for the first time."""
    met = set()
    for batch in batches:
        n, keys, anchors = [], [], []
        for s in shingle_sets(batch["text"]):
            key = _set_key(s)
            n.append(len(s))
            keys.append(key)
            anchors.append(None if key in met else s[: len(s) // 4 + int(_margin(len(s)))].view(np.int64))
            met.add(key)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(keys, pa.int64()), pa.array(anchors, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "anchors"],
        )


def _whole_sets(batches: Iterator[pa.RecordBatch], wanted: HashFilter) -> Iterator[pa.RecordBatch]:
    """Whole sets of the documents whose set may be wanted."""
    met = set()
    for batch in batches:
        keys, sets = [], []
        for s in shingle_sets(batch["text"]):
            key = _set_key(s)
            if key not in met and wanted.may_hold(np.array([key]))[0]:
                keys.append(key)
                sets.append(s.view(np.int64))
                met.add(key)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
            ["set_key", "n_shingles", "shingles"],
        )


def region_links(
    sets: list[np.ndarray], label: np.ndarray | None = None, visits: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links between the sets of one region, enough to connect all that links connect.

    The first set is the first pivot.  Each pivot is compared with the sets of
    other classes whose distance to the first pivot differs by at most 1/4.
    Members of the smallest class come next, so a large class of near copies is
    never compared with itself.  Sets of equal ``label`` are known to be
    connected.  With ``visits``, only the sets that it marks become pivots.
    """
    size = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    label = np.arange(len(sets)) if label is None else np.unique(label, return_inverse=True)[1]
    visits = np.ones(len(sets), dtype=bool) if visits is None else visits
    waiting = np.ones(len(sets), dtype=bool)
    member = np.zeros(codes.max() + 1, dtype=bool)
    links, pivot, distance = [], int(np.argmax(visits)), None
    while True:
        own = codes[starts[pivot] : starts[pivot] + size[pivot]]
        member[own] = True
        common = np.add.reduceat(member[codes], starts, dtype=np.int64)
        member[own] = False
        union = size + size[pivot] - common
        if distance is None:
            distance = 1 - common / union
        near = np.abs(distance - distance[pivot]) <= 0.25 + 1e-9
        linked = np.flatnonzero(waiting & near & (label != label[pivot]) & (100 * common >= 75 * union))
        links += [(pivot, int(x)) for x in linked]
        label[np.isin(label, label[linked])] = label[pivot]
        waiting[pivot] = False
        counts = np.bincount(label[waiting], minlength=len(sets))
        left = np.flatnonzero(waiting & visits)
        if np.count_nonzero(counts) < 2 or not len(left):
            return links
        pivot = int(left[np.argmin(counts[label[left]])])


def _joined(key: tuple, table: pa.Table) -> pa.Table:
    table = table.sort_by([("visits", "descending"), ("central", "descending"), ("first_id", "ascending")])
    shingles = table["shingles"].combine_chunks()
    ids = table["first_id"].to_numpy()
    values, cuts = shingles.values.to_numpy(), shingles.offsets.to_numpy()
    sets = [values[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    links = region_links(sets, table["label"].to_numpy(), table["visits"].to_numpy())
    a, b = (ids[[link[k] for link in links]] if links else np.zeros(0, np.int64) for k in (0, 1))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_in(tasks: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that the tasks of ``tasks(pivot, block, part, set_id, first_id, central, label, visits)`` find."""
    return tasks.join(sets, "set_id").drop("set_id").groupBy("pivot", "block", "part").applyInArrow(_joined, "a long, b long")


def _links_between_blocks(members: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """All links of regions with several blocks, given those within blocks and to the regions' pivots.

    ``members`` has ``pivot, blocks, block, set_id, first_id, central`` for the sets of these regions.
    """
    apart_before = None
    while True:
        found = components(links).select(F.col("node").alias("first_id"), "component")
        labelled = members.join(found, "first_id", "left").withColumn("label", F.coalesce("component", "first_id")).drop("component")
        classes = labelled.groupBy("pivot", "blocks", "label").agg(F.count("*").alias("n"), F.min("first_id").alias("one"))
        by_size = Window.partitionBy("pivot").orderBy(F.desc("n"), "label")
        classes = written(classes.withColumn("place", F.row_number().over(by_size) - 1).where("place > 0").drop("n"))
        labelled = labelled.join(classes.select("pivot").distinct(), "pivot", "left_semi")
        apart = labelled.join(classes.select("pivot", "label", "one", "place"), ["pivot", "label"])
        sets_apart = apart.count()
        if not sets_apart:
            return links
        # One set of each class joins what is alike. When that stops helping, all sets that are still apart visit.
        last = apart_before is not None and 2 * sets_apart > apart_before or sets_apart <= VISITORS
        if not last:
            apart = apart.where(f"first_id = one and place <= {VISITORS}")
        part = F.pmod(F.xxhash64("first_id"), F.ceil(F.count("*").over(Window.partitionBy("pivot")) / VISITORS)).cast("int")
        apart = written(apart.withColumn("part", part).drop("one", "place"))
        parts = apart.select("pivot", "part").distinct()
        hosts = labelled.join(parts, "pivot").withColumn("visits", F.lit(False))
        visitors = apart.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("visits", F.lit(True))
        tasks = hosts.unionByName(visitors).groupBy("pivot", "block", "part", "set_id", "first_id", "central", "label").agg(F.max("visits").alias("visits"))
        links = written(links.unionByName(_links_in(tasks, sets)))
        if last:
            return links
        apart_before = sets_apart


def jaccard_components(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of 5-word shingles link, directly or through others.

    ``docs`` needs ``doc_id`` (integer) and ``text``.  The result has one row
    for each input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links reach.  Texts with fewer than five words
    have their whole sequence as one shingle.  Null texts and texts without
    words have none and are linked with nothing.  Equal sets, repeated rows
    included, count as one set in the join.  An empty table gives an empty
    result.

    Shingles are compared by 64-bit hashes.  A task holds about ``BLOCK_SETS`` sets
    or ``BLOCK_SHINGLES`` shingles, or a single longer set.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchored = written(
        texts.mapInArrow(_anchored, "doc_id long, n_shingles long, set_key long, anchors array<long>")
    )
    classes = written(
        anchored.where("n_shingles > 0 and doc_id is not null")
        .groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("first_id"))
    )
    entries = anchored.select(
        "set_key", F.col("n_shingles").cast("int").alias("n"), F.explode("anchors").alias("anchor")
    )
    pivot = Window.partitionBy("anchor")
    documents = written(anchored.drop("anchors"))
    shared = written(
        entries.withColumns(
            {"sharing": F.count("*").over(pivot), "others": F.min("set_key").over(pivot) < F.max("set_key").over(pivot)}
        )
        .where("others").drop("others").distinct()
    )

    discard(anchored)

    # A linked set has at least three quarters of this one's shingles; `need` is the smallest margin of such a set.
    least = "((3 * n + 3) div 4)"
    need = F.expr(f"least({least} - {least} div 4, {MARGIN} + {least} div 32)")
    own = Window.partitionBy("set_key", "n")
    regions = (
        shared.withColumns(
            {
                "need": need,
                "entries": F.count("*").over(own),
                "central": F.sum("sharing").over(own),
                "place": F.row_number().over(own.orderBy("sharing", "anchor")),
            }
        )
        # Any `need` shared pivots include one of the rarest `entries - need + 1`.
        .where("entries >= need and place <= entries - need + 1")
        .select("anchor", "set_key", "central")
    )
    regions = written(regions)
    discard(shared)
    pivots = (
        regions.groupBy("anchor")
        .agg(F.max(F.struct("central", "set_key")).alias("top"), F.count("*").alias("members"))
        .where("members > 1")
        .select("anchor", F.col("top.set_key").alias("pivot"))
    )
    members = written(regions.join(pivots, "anchor").select("pivot", "set_key", "central").distinct())

    wanted = texts.sparkSession.sparkContext.broadcast(HashFilter(members, "set_key"))
    sets = texts.mapInArrow(
        lambda batches: _whole_sets(batches, wanted.value), "set_key long, n_shingles long, shingles array<long>"
    )
    # Whole sets are the bulk of the data. With a single key they move once to drop copies and meet
    # their regions, and once more to the tasks.
    set_id = F.struct("set_key", "n_shingles").alias("set_id")
    sets = written(sets).select(set_id, "shingles").dropDuplicates(["set_id"])
    members = members.join(classes, "set_key")
    blocks = members.groupBy("pivot").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    members = written(
        members.join(blocks, "pivot").select(
            "pivot", "blocks", block.alias("block"), set_id, "first_id", "central", (F.col("set_key") == F.col("pivot")).alias("hub")
        )
    )
    everywhere = F.when(F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    tasks = members.withColumn("block", F.explode(everywhere)).select(
        "pivot", "block", F.lit(0).alias("part"), "set_id", "first_id", "central", F.col("first_id").alias("label"), F.lit(True).alias("visits")
    )
    links = written(_links_in(tasks, sets))
    large = members.where("blocks > 1").drop("hub")
    if not large.isEmpty():
        links = _links_between_blocks(large, sets, links)

    found = components(links).withColumnRenamed("node", "first_id")
    classes = classes.join(found, "first_id", "left")
    return (
        documents.join(classes, ["n_shingles", "set_key"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each linked group, the one with the smallest ``doc_id``.

    Equal sets of shingles are a group too.  Documents without words all stay.
    """
    return drop_found(docs, lambda texts: jaccard_components(texts).where("doc_id <> component_id"))
