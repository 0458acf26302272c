"""Additive bias models: a global mean plus movie, user and genre effects.

Effects are fitted once each, in the order movie, user, genre, each on the
residual left by the ones before it.  A regularized effect divides the
residual's sum by ``n + lambda`` instead of ``n``, shrinking groups with few
ratings towards zero.  The genre key is the whole genres string as stored, and
a missing genres value is a group of its own.

Every effect is one grouped aggregation of ``(n, sum of residual)``; the
residual needs the earlier effects, which arrive by joins on their keys.  The
mean is a scalar and travels to the executors as a literal.  Movie and genre
tables hold one short row for each title or combination and are broadcast, so
ratings never move to meet them; the user table grows with the data and is
never forced into a broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOVIE, USER, GENRE = "movie", "user", "genre"
KEYS = {MOVIE: "movie_id", USER: "user_id", GENRE: "genres"}
EFFECT_TABLE_SCHEMA = "kind string, key_id bigint, genres string, n bigint, effect double"

MIXED, SEQUENTIAL = "mixed", "sequential"


def global_mean(train: DataFrame) -> tuple[float | None, int]:
    """``(mu, n)``: the mean rating and row count, fetched as two scalars."""
    row = train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")).first()
    return row["mu"], row["n"]


def effect_sums(df: DataFrame, kind: str, residual: Column) -> DataFrame:
    """Per group of ``kind``: ``key, n, s`` with ``s`` the sum of ``residual``."""
    return df.groupBy(KEYS[kind]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(residual).alias("s")
    )


def shrunk(sums: DataFrame, kind: str, lam: float, name: str = "effect") -> DataFrame:
    """``key, n, effect = s / (n + lam)``; at ``lam = 0`` the plain mean residual."""
    return sums.select(
        KEYS[kind], "n", (F.col("s") / (F.col("n") + F.lit(float(lam)))).alias(name)
    )


def join_effect(df: DataFrame, effect: DataFrame, kind: str, name: str) -> DataFrame:
    """Left-join one effect table as column ``name``; genres match null-safely."""
    key = KEYS[kind]
    table = effect.select(F.col(key).alias("_k"), F.col("effect").alias(name))
    if kind == GENRE:
        cond = df[key].eqNullSafe(table["_k"])
    else:
        cond = df[key] == table["_k"]
    return df.join(table if kind == USER else F.broadcast(table), cond, "left").drop("_k")


@dataclass
class BiasModel:
    """A fitted bias model: ``mu`` and effect tables ``(key, n, effect)`` per kind."""

    mu: float
    n: int
    effects: dict[str, DataFrame] = field(default_factory=dict)
    lambdas: dict[str, float] = field(default_factory=dict)

    def predict(self, df: DataFrame, missing_genre: float | None = None) -> DataFrame:
        """Add ``prediction = mu + effects``; null when any effect is missing.

        With ``missing_genre`` set, a row whose genre group has no effect uses
        that value instead of giving a null prediction.
        """
        out = df
        total = F.lit(float(self.mu))
        for kind, table in self.effects.items():
            name = f"_b_{kind}"
            out = join_effect(out, table, kind, name)
            term = F.col(name)
            if kind == GENRE and missing_genre is not None:
                term = F.coalesce(term, F.lit(float(missing_genre)))
            total = total + term
        return out.withColumn("prediction", total).drop(
            *[f"_b_{kind}" for kind in self.effects]
        )

    def to_table(self, with_mean: bool = True) -> DataFrame:
        """Effects in long form: ``kind, key_id, genres, n, effect``."""
        parts = []
        for kind, table in self.effects.items():
            key = KEYS[kind]
            parts.append(
                table.select(
                    F.lit(kind).alias("kind"),
                    (F.col(key) if kind != GENRE else F.lit(None)).cast("bigint").alias("key_id"),
                    (F.col(key) if kind == GENRE else F.lit(None)).cast("string").alias("genres"),
                    F.col("n").cast("bigint").alias("n"),
                    F.col("effect").cast("double").alias("effect"),
                )
            )
        table = parts[0]
        for part in parts[1:]:
            table = table.unionByName(part)
        if with_mean:
            spark = table.sparkSession
            mean = spark.createDataFrame(
                [("mean", None, None, int(self.n), float(self.mu))], EFFECT_TABLE_SCHEMA
            )
            table = mean.unionByName(table)
        return table

    @classmethod
    def from_table(cls, table: DataFrame, lambdas: dict[str, float]) -> "BiasModel":
        """The model that :meth:`to_table` gave, its mean row included."""
        mean = table.where("kind = 'mean'").first()
        effects = {
            kind: table.where(F.col("kind") == kind).select(
                F.col("genres" if kind == GENRE else "key_id").alias(key), "n", "effect"
            )
            for kind, key in KEYS.items()
        }
        return cls(mean["effect"], mean["n"], effects, lambdas)

    def persisted(self, persist) -> "BiasModel":
        """The same model with each effect table passed through ``persist(df, kind)``."""
        return BiasModel(
            self.mu,
            self.n,
            {kind: persist(table, kind) for kind, table in self.effects.items()},
            dict(self.lambdas),
        )


def predict_side_by_side(df: DataFrame, models: list[BiasModel], names: list[str]) -> DataFrame:
    """Add each model's prediction under its name, as :meth:`BiasModel.predict` gives it.

    The models' effects are first put side by side in one table per key, so the
    rows are joined once per key, however many models there are.
    """
    totals = {name: F.lit(float(model.mu)) for name, model in zip(names, models)}
    joined = []
    for kind, key in KEYS.items():
        having = {name: model.effects[kind] for name, model in zip(names, models) if kind in model.effects}
        if not having:
            continue
        long = reduce(
            DataFrame.unionByName,
            [table.select(F.col(key).alias("_k"), F.lit(name).alias("_m"), "effect") for name, table in having.items()],
        )
        columns = {name: f"_b_{kind}_{name}" for name in having}
        wide = long.groupBy("_k").agg(
            *[F.max(F.when(F.col("_m") == name, F.col("effect"))).alias(column) for name, column in columns.items()]
        )
        same = df[key].eqNullSafe(wide["_k"]) if kind == GENRE else df[key] == wide["_k"]
        df = df.join(wide if kind == USER else F.broadcast(wide), same, "left").drop("_k")
        for name, column in columns.items():
            totals[name] = totals[name] + F.col(column)
        joined += columns.values()
    return df.withColumns(totals).drop(*joined)


def _residual(mu: float, *terms: str) -> Column:
    r = F.col("rating") - F.lit(float(mu))
    for t in terms:
        r = r - F.col(t)
    return r


def fit_item_user(
    train: DataFrame,
    mu: float,
    n: int,
    lam: float = 0.0,
    with_genre: bool = False,
    genre_lam: float | None = None,
) -> BiasModel:
    """Sequential fit of movie, user and optionally genre effects at one ``lam``.

    ``lam = 0`` gives the plain models (mean residuals).  ``genre_lam``, when
    set, is used for the genre effect instead of ``lam``.
    """
    item = shrunk(effect_sums(train, MOVIE, _residual(mu)), MOVIE, lam)
    with_item = join_effect(train, item, MOVIE, "_bi")
    user = shrunk(effect_sums(with_item, USER, _residual(mu, "_bi")), USER, lam)
    effects = {MOVIE: item, USER: user}
    if with_genre:
        with_user = join_effect(with_item, user, USER, "_bu")
        g_lam = lam if genre_lam is None else genre_lam
        effects[GENRE] = shrunk(
            effect_sums(with_user, GENRE, _residual(mu, "_bi", "_bu")), GENRE, g_lam
        )
    return BiasModel(mu, n, effects, {"lambda": lam})


def fit_mixed(train: DataFrame, mu: float, n: int, lam3: float, lam4: float) -> BiasModel:
    """The fourth model with residuals mixed as its original code fits them.

    movie: ``sum(r - mu) / (n + lam4)``;
    user: ``sum(r - mu - b_i(lam3)) / (n + lam4)``;
    genre: ``sum(r - mu - b_i(0) - b_u(0)) / (n + lam4)``.
    """
    item_sums = effect_sums(train, MOVIE, _residual(mu))
    item = shrunk(item_sums, MOVIE, lam4)
    item3 = shrunk(item_sums, MOVIE, lam3)
    item0 = shrunk(item_sums, MOVIE, 0.0)
    with3 = join_effect(train, item3, MOVIE, "_bi3")
    user = shrunk(effect_sums(with3, USER, _residual(mu, "_bi3")), USER, lam4)
    with0 = join_effect(train, item0, MOVIE, "_bi0")
    user0 = shrunk(effect_sums(with0, USER, _residual(mu, "_bi0")), USER, 0.0)
    with00 = join_effect(with0, user0, USER, "_bu0")
    genre = shrunk(effect_sums(with00, GENRE, _residual(mu, "_bi0", "_bu0")), GENRE, lam4)
    return BiasModel(mu, n, {MOVIE: item, USER: user, GENRE: genre}, {"lambda3": lam3, "lambda4": lam4})


def fit_sequential(train: DataFrame, mu: float, n: int, lam: float) -> BiasModel:
    """The fourth model as described in words: every effect in sequence at one ``lam``."""
    return fit_item_user(train, mu, n, lam, with_genre=True)
