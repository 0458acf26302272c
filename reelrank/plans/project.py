"""One input folder's stages, written once and shared by every job.

The input folder holds the raw tables (``ratings``, ``movie_lines``,
``rating_lines``, ``archives``, one Parquet file or folder each).  Each stage a
job needs (the parsed catalog, the current ratings, the enriched ratings, the
split, fitted effect tables, tuning curves) is written as a Parquet table under
the session's shared storage folder and read back.  That cuts lineage, lets
several jobs reuse a stage without recomputing it, and means a lost executor
costs only the tasks of the stage being written.  A stage is reused only when
its write finished (its ``_SUCCESS`` marker exists); the storage path includes
a signature of the input files, so changed inputs give fresh stages.

The current ratings and their split are bucketed by user.  The ratings are
shuffled once, when duplicates are removed; everything later that groups or
joins them by user reads them as they lie.  Titles are long and seldom needed,
so they stay in the catalog and are joined where a job asks for them.
"""

from __future__ import annotations

import hashlib
import re
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import reelrank
from reelrank.functions.time import utc_datetime
from reelrank.operators import bias as bias_ops
from reelrank.operators import current as current_ops
from reelrank.operators import split as split_ops
from reelrank.operators import tuning as tuning_ops
from reelrank.plans.storage import VersionedTable, hadoop_path
from reelrank.session import storage_root
from reelrank.sources import catalog as catalog_src
from reelrank.sources import rating_lines as rating_lines_src

RAW_SCHEMAS = {
    "movie_lines": catalog_src.CATALOG_LINE_SCHEMA,
    "rating_lines": rating_lines_src.RATING_LINE_SCHEMA,
}

#: How the folders begin that attempts at a stage write.
ATTEMPT = "attempt-"

#: Ratings per bucket of the tables that are bucketed by user, and the fewest buckets.
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 8

_PROJECTS: dict[tuple, "Project"] = {}
_LOCK = threading.Lock()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly distributed) file system."""
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def complete_attempt(spark: SparkSession, path: str) -> str | None:
    """The first folder under ``path`` that an attempt has written to its end, or None."""
    folder, files = hadoop_path(spark, path)
    if not files.exists(folder):
        return None
    names = sorted(status.getPath().getName() for status in files.listStatus(folder))
    attempts = (f"{path}/{name}" for name in names if name.startswith(ATTEMPT))
    return next((a for a in attempts if path_exists(spark, f"{a}/_SUCCESS")), None)


def input_files(spark: SparkSession, folder: str) -> list[str]:
    """Name, size and modification time of all files below ``folder``."""
    p, fs = hadoop_path(spark, folder)
    found = []
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return sorted(found)


def input_signature(spark: SparkSession, *folders: str) -> str:
    """A short hash of all files below ``folders``."""
    parts = [*folders, reelrank.__version__]
    for folder in folders:
        parts += input_files(spark, folder)
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


class Project:
    """The stages of one input folder, built on first use and written to storage."""

    def __init__(
        self, spark: SparkSession, source_dir: str, work_dir: str | None = None, signature: str | None = None
    ):
        self.spark = spark
        self.source = source_dir.rstrip("/")
        self.root = root = (work_dir or storage_root(spark)).rstrip("/")
        self.signature = signature or input_signature(spark, self.source)
        self.work = f"{root}/reelrank/{self.signature}"
        # What must outlive a change of the input: stream checkpoints, merged deliveries and saved models.
        self.lasting = f"{root}/reelrank/lasting-{hashlib.sha1(self.source.encode()).hexdigest()[:16]}"
        self._building: set[str] = set()
        self._memo: dict[str, object] = {}
        self._lock = threading.RLock()

    # -- storage -----------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.work}/{name}"

    def raw(self, name: str) -> DataFrame:
        """A raw input table of the folder."""
        reader = self.spark.read
        if name in RAW_SCHEMAS:
            reader = reader.schema(RAW_SCHEMAS[name])
        return reader.parquet(f"{self.source}/{name}.parquet")

    def stored(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: list[str] | None = None,
        by_user: bool = False,
    ) -> DataFrame:
        """The stage ``name``: written from ``build()`` unless already complete.

        Each attempt writes to a folder of its own, so applications that build
        the same stage at once don't touch each other's files.  With ``by_user``
        the table is bucketed; ``build()`` should give rows as :meth:`dealt_by_user`
        deals them, so that each bucket is written by one task.
        """
        with self._lock:
            if name in self._memo:
                return self._memo[name]
            if name in self._building:
                raise ValueError(f"the stage {name} is being built and can't be part of itself")
            path = self.path(name)
            complete = complete_attempt(self.spark, path)
            if complete is None:
                self._building.add(name)
                try:
                    complete = f"{path}/{ATTEMPT}{uuid.uuid4().hex}"
                    writer = build().write
                    if partition_by:
                        writer = writer.partitionBy(*partition_by)
                    if by_user:
                        writer = writer.bucketBy(self.buckets(), "user_id").sortBy("user_id").format("parquet")
                        writer.option("path", complete).saveAsTable(self._table_name(complete))
                    else:
                        writer.parquet(complete)
                finally:
                    self._building.discard(name)
            df = self._bucketed(complete, partition_by) if by_user else self.spark.read.parquet(complete)
            self._memo[name] = df
            return df

    def buckets(self) -> int:
        """The number of buckets of this folder's ratings."""
        rows = self.scalar("n_ratings", lambda: self.raw("ratings").count())
        return max(LEAST_BUCKETS, -(-rows // BUCKET_ROWS))

    def dealt_by_user(self, df: DataFrame) -> DataFrame:
        """``df`` with one partition for each bucket."""
        return df.repartition(self.buckets(), "user_id")

    @staticmethod
    def _table_name(path: str) -> str:
        return "reelrank_" + re.sub(r"\W", "_", path.rsplit(ATTEMPT, 1)[-1])

    def _bucketed(self, path: str, partition_by: list[str] | None) -> DataFrame:
        """The bucketed table at ``path``, made known to this session if another one wrote it."""
        name = self._table_name(path)
        if not self.spark.catalog.tableExists(name):
            fields = self.spark.read.parquet(path).schema.fields
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet {parts} CLUSTERED BY (user_id) "
                f"SORTED BY (user_id) INTO {self.buckets()} BUCKETS LOCATION '{path}'"
            )
            if partition_by:
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return self.spark.table(name)

    def persist_as(self, prefix: str) -> Callable[[DataFrame, str], DataFrame]:
        """A ``persist(df, name)`` callback writing under ``prefix``."""
        return lambda df, name: self.stored(f"{prefix}/{name}", lambda: df)

    def scalar(self, name: str, compute: Callable[[], object]) -> object:
        """A driver-side value computed once per project."""
        with self._lock:
            if name not in self._memo:
                self._memo[name] = compute()
            return self._memo[name]

    def saved_number(self, name: str, compute: Callable[[], float]) -> float:
        """A number that costs much to compute, written when known and read by later runs.

        Calls for different names may run at the same time.
        """
        path = self.path(name)
        complete = complete_attempt(self.spark, path)
        if complete is None:
            complete = f"{path}/{ATTEMPT}{uuid.uuid4().hex}"
            self.spark.createDataFrame([(float(compute()),)], "value double").coalesce(1).write.parquet(complete)
        return self.spark.read.parquet(complete).first()["value"]

    def continued(
        self, name: str, build: Callable[[Callable[[str], DataFrame] | None], dict[str, DataFrame]]
    ) -> Callable[[str], DataFrame]:
        """Tables that keep what earlier deliveries brought, as a reader by table name.

        When the folder's files change, ``build(previous)`` makes the next version
        from them and the version before.  ``previous`` is None at first, and again
        when a ratings file seen earlier is gone: those ratings were replaced, so
        nothing merged into them counts any more.
        """
        store = VersionedTable(self.spark, f"{self.lasting}/{name}")

        def update() -> int:
            files, last = input_files(self.spark, f"{self.source}/ratings.parquet"), store.current()
            if last is not None:
                seen = store.read("inputs", last).first()
                if seen["signature"] == self.signature:
                    return last
                if not set(seen["ratings_files"]) <= set(files):
                    last = None
            tables = build(None if last is None else lambda table: store.read(table, last))
            inputs = self.spark.createDataFrame(
                [(self.signature, files)], "signature string, ratings_files array<string>"
            )
            return store.publish({**tables, "inputs": inputs})

        version = self.scalar(f"version/{name}", update)
        return lambda table: store.read(table, version)

    def over(self, name: str, ratings: DataFrame) -> "Project":
        """The same stages over other current ratings, stored under ``name``.

        ``ratings`` should lie as :meth:`dealt_by_user` of this project deals them.
        """
        self.buckets()  # counts this project's ratings; the other one has as many buckets
        other = Project(self.spark, self.source, self.root, f"{self.signature}/{name}")
        other._memo = {"catalog": self.catalog(), "n_ratings": self._memo["n_ratings"]}
        other._drawn(lambda: ratings)
        return other

    # -- ingest ------------------------------------------------------------------

    def catalog(self) -> DataFrame:
        """``M``: one row per movie id from the catalog lines."""
        return self.stored(
            "catalog", lambda: catalog_src.load_movie_catalog(self.raw("movie_lines"))
        )

    def catalog_rejects(self) -> DataFrame:
        """Catalog lines that give no row, with the reason (the catalog's quarantine)."""
        return self.stored(
            "catalog_rejects", lambda: catalog_src.catalog_rejects(self.raw("movie_lines"))
        )

    def _drawn(self, ratings: Callable[[], DataFrame]) -> DataFrame:
        build = lambda: split_ops.with_draw_buckets(current_ops.with_origin(ratings(), 1))
        return self.stored("ratings_by_user", build, by_user=True)

    def drawn(self) -> DataFrame:
        """The current ratings with the buckets of their draws for the split and their mark for merges."""
        return self._drawn(lambda: current_ops.clean_ratings(self.dealt_by_user(self.raw("ratings"))))

    def current(self) -> DataFrame:
        """``R``: the current rating per user and movie."""
        return self.drawn().select(*current_ops.RATING_COLUMNS)

    def enriched(self) -> DataFrame:
        """``E``: current ratings with UTC time, title and genres."""
        return self.stored(
            "enriched", lambda: current_ops.enrich_ratings(self.current(), self.catalog())
        )

    # -- split -------------------------------------------------------------------

    def split(self) -> DataFrame:
        """The three-way split of the current ratings with their genres, written partitioned by ``split``."""
        def build() -> DataFrame:
            labelled = split_ops.three_way_split(self.drawn().drop("stored"), persist=self.persist_as("stages"))
            genres = self.catalog().select("movie_id", "genres")
            return labelled.join(F.broadcast(genres), "movie_id", "left")

        return self.stored("split", build, partition_by=["split"], by_user=True)

    def enriched_split(self) -> DataFrame:
        """All rows of :meth:`split` with the columns of ``E`` and ``split``.

        A title is looked up only if it is used: each movie has one, so Spark
        drops the join where no later step reads the column.
        """
        titles = self.catalog().groupBy("movie_id").agg(F.first("title").alias("title"))
        rows = self.split().withColumn("rated_at", utc_datetime(F.col("epoch_seconds")))
        return rows.join(titles, "movie_id", "left").select(
            "user_id", "movie_id", "rating", "rated_at", "title", "genres", "split"
        )

    def part(self, *names: str) -> DataFrame:
        """Rows of the named splits, with the columns of ``E``; the filter prunes partitions."""
        return self.enriched_split().where(F.col("split").isin(*names)).drop("split")

    def train(self) -> DataFrame:
        return self.part(split_ops.SPLIT_TRAIN)

    def test(self) -> DataFrame:
        return self.part(split_ops.SPLIT_TEST)

    def dev(self) -> DataFrame:
        return self.part(split_ops.SPLIT_TRAIN, split_ops.SPLIT_TEST)

    def validation(self) -> DataFrame:
        return self.part(split_ops.SPLIT_VALIDATION)

    # -- bias models ---------------------------------------------------------------

    def mean_of(self, which: str) -> tuple[float, int]:
        """``(mu, n)`` of ``'train'`` or ``'dev'``."""
        source = self.train if which == "train" else self.dev
        return self.scalar(f"mean/{which}", lambda: bias_ops.global_mean(source()))

    def model(self, which: str, kind: str, lam3: float = 0.0, lam4: float = 0.0) -> bias_ops.BiasModel:
        """A bias model fitted on ``which`` (``'train'`` or ``'dev'``), effect tables written.

        ``kind``: ``'plain'`` (movie, user), ``'plain_genre'``, ``'reg'`` (at
        ``lam3``), ``'reg_genre'`` (mixed at ``lam3, lam4``) or ``'sequential'``
        (at ``lam4``).
        """
        key = f"model/{which}/{kind}/{lam3!r}/{lam4!r}"
        with self._lock:
            if key in self._memo:
                return self._memo[key]
            data = self.train() if which == "train" else self.dev()
            mu, n = self.mean_of(which)
            if kind == "plain":
                model = bias_ops.fit_item_user(data, mu, n, 0.0)
            elif kind == "plain_genre":
                model = bias_ops.fit_item_user(data, mu, n, 0.0, with_genre=True)
            elif kind == "reg":
                model = bias_ops.fit_item_user(data, mu, n, lam3)
            elif kind == "reg_genre":
                model = bias_ops.fit_mixed(data, mu, n, lam3, lam4)
            elif kind == "sequential":
                model = bias_ops.fit_sequential(data, mu, n, lam4)
            else:
                raise ValueError(f"unknown model kind {kind!r}")
            tag = key.replace("/", "_").replace("'", "")
            model = model.persisted(lambda df, part: self.stored(f"effects/{tag}/{part}", lambda: df))
            self._memo[key] = model
            return model

    # -- tuning ------------------------------------------------------------------

    def curve_item_user(self) -> DataFrame:
        mu, _ = self.mean_of("train")
        return self.stored(
            "curves/item_user",
            lambda: tuning_ops.curve_item_user(self.train(), self.test(), mu),
        )

    def lambda3(self) -> float:
        return self.scalar("lambda3", lambda: tuning_ops.pick_lambda(self.curve_item_user())[0])

    def curve_genre(self) -> DataFrame:
        mu, _ = self.mean_of("train")
        lam3 = self.lambda3()
        return self.stored(
            "curves/genre_mixed",
            lambda: tuning_ops.curve_genre_mixed(self.train(), self.test(), mu, lam3),
        )

    def lambda4(self) -> float:
        return self.scalar("lambda4", lambda: tuning_ops.pick_lambda(self.curve_genre())[0])

    def curve_genre_sequential(self) -> DataFrame:
        mu, _ = self.mean_of("train")
        return self.stored(
            "curves/genre_sequential",
            lambda: tuning_ops.curve_genre_sequential(self.train(), self.test(), mu),
        )


def project_for(spark: SparkSession, source_dir: str) -> Project:
    """The :class:`Project` of ``source_dir`` as its files are now.

    Calls on unchanged files share one project within a Spark application.
    """
    signature = input_signature(spark, source_dir.rstrip("/"))
    key = (spark.sparkContext.applicationId, signature, storage_root(spark))
    with _LOCK:
        if key not in _PROJECTS:
            _PROJECTS[key] = Project(spark, source_dir, signature=signature)
        return _PROJECTS[key]
