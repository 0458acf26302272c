"""Prepare a training corpus: drop toxic, copied and leaked documents, then mix sources.

``run(spark, folder)`` applies ``STAGES`` to the ``documents`` of a folder.
Each stage's result is written to the session's shared folder and read by the
next one, so a failure costs the running stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.exact_dedup import drop_exact_duplicates
from reelrank.llm.jaccard_join import drop_near_duplicates
from reelrank.llm.mixing import mix_sources
from reelrank.llm.storage import written
from reelrank.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier doesn't reject."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add to each document of the mix how many of its words are taken, repeats counted."""
    others = [c for c in docs.columns if c not in ("doc_id", "source")]
    return mix_sources(docs, keep=others).where("taken > 0").select(*docs.columns, "size", "taken")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
