"""Jobs over the ``documents`` of a folder; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.chunk_dedup import repeated_spans
from reelrank.llm.decontamination import contaminated
from reelrank.llm.exact_dedup import exact_duplicates, normalised
from reelrank.llm.jaccard_join import jaccard_components
from reelrank.llm.joins import join_few
from reelrank.llm.language_id import fit_language_id, predict_language
from reelrank.llm.lm_scoring import score_texts
from reelrank.llm.mixing import mix_sources
from reelrank.llm.personal_data import KINDS, personal_data
from reelrank.llm.quality import fit_quality, score_quality
from reelrank.llm.sharding import byte_size, shard_documents
from reelrank.llm.token_alignment import align_tokens
from reelrank.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity, with_labels
from reelrank.llm.whitening import whiten

SHARDS = 40
COMPONENTS = 4


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int, held: int) -> Column:
    """Whether a document is held out, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == held


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of 5-word shingles overlap by three quarters or more."""
    return jaccard_components(_table(spark, folder, "documents"))


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document: 0 poor, 1 good but toxic, 2 good."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    grades = labels.select("doc_id", grade.alias("grade")).where("grade is not null")
    return score_quality(docs, fit_quality(join_few(docs.select("doc_id", "text"), grades, "doc_id", "left")))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Say for every document which copy of its text stays, with the digest of the text."""
    docs = _table(spark, folder, "documents")
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")).distinct()
    groups = exact_duplicates(docs).drop("digest")
    return groups.join(digests, "doc_id").withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """List the passages of each document that an earlier document holds too."""
    return repeated_spans(_table(spark, folder, "documents"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Choose how many words each document gives to a mix of all sources."""
    return mix_sources(_table(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's personal data by kind, with all spans in order."""
    docs = _table(spark, folder, "documents").select("doc_id")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    label = F.concat_ws(":", "kind", "start", "end")
    spans = personal_data(_table(spark, folder, "documents")).withColumn("span", F.struct("start", order.alias("k"), "end", label.alias("label")))
    joined = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda s: s["label"]), ",")
    fixed = ~F.col("learned")
    counts = spans.groupBy("doc_id").agg(
        *[F.count_if(fixed & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        joined(F.collect_list(F.when(fixed, F.col("span")))).alias("base"),
        joined(F.collect_list("span")).alias("spans"),
    )
    return docs.join(counts, "doc_id", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that hold items of the benchmark."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learned from four fifths of the documents."""
    docs, held = _table(spark, folder, "documents"), _fold(5, 0)
    predicted = predict_language(docs, fit_language_id(docs.where(~held)))
    return predicted.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, learned from the labels of two thirds of the documents."""
    docs, held = _table(spark, folder, "documents"), _fold(3, 1)
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held)
    model = fit_toxicity(with_labels(docs.where(~held).select("doc_id", "text"), labels))
    return score_toxicity(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document its log probability under a model of six sevenths of the documents."""
    held = _fold(7, 2)
    scores = score_texts(_table(spark, folder, "documents").select("doc_id", "text", (~held).alias("training")))
    return scores.select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes"
    )


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Count for each document how the tokens of two tokenizers overlap, with a digest of their groups."""
    aligned = align_tokens(_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Give every embedding its coordinates on the four main components, scaled to variance 1."""
    whitened = whiten(_table(spark, folder, "embeddings"), COMPONENTS)
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def place_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document its place in 40 shards of equal bytes, with the checksum of its text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumns({
        "size": byte_size(F.col("text")),
        "text_crc32": F.crc32(F.coalesce(F.col("text"), F.lit(""))),
    })
    return shard_documents(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
