"""Lambda sweeps: test RMSE of a regularized bias model over a grid of lambdas.

Fitting the model once per lambda would repeat every grouped aggregation and
join for each grid point.  A regularized effect is ``s / (n + lambda)``, so the
sweep instead aggregates, per group, ``n`` and one residual sum per lambda that
actually changes the residual, and evaluates every grid point as a column
expression.  One plan per sweep holds a fixed number of joins and
aggregations, whatever the grid size; grids are processed in chunks so the
number of columns stays within whole-stage code generation limits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTER_GRID = [i / 4 for i in range(41)]
CHUNK = 21


def quarter_grid(start: float, count: int) -> list[float]:
    """``count`` lambdas in quarter steps from ``start``."""
    return [start + i / 4 for i in range(count)]


def _col(prefix: str, j: int) -> str:
    return f"{prefix}_{j}"


def _shrink(s: Column, n: Column, lam: float) -> Column:
    return s / (n + F.lit(float(lam)))


def _finish(test_scored: DataFrame, grid: list[float]) -> DataFrame:
    """From per-row squared errors ``sq_j`` and ``scored``, one ``(lambda, rmse)`` row per j."""
    sums = test_scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("scored")).alias("n_scored"),
        *[F.sum(_col("sq", j)).alias(_col("sse", j)) for j in range(len(grid))],
    )
    complete = (F.col("n_scored") == F.col("n")) & (F.col("n") > 0)
    points = F.array(
        *[
            F.struct(
                F.lit(float(lam)).alias("lambda"),
                F.when(complete, F.sqrt(F.col(_col("sse", j)) / F.col("n"))).alias("rmse"),
            )
            for j, lam in enumerate(grid)
        ]
    )
    return sums.select(F.inline(points))


def _chunked(
    grid: list[float], plan: Callable[[list[float]], DataFrame], chunk: int = CHUNK
) -> DataFrame:
    parts = [plan(grid[i : i + chunk]) for i in range(0, len(grid), chunk)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _item_sums(train: DataFrame, mu: float) -> DataFrame:
    return train.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_i"), F.sum(F.col("rating") - F.lit(mu)).alias("s_i")
    )


def _with(df: DataFrame, table: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    renamed = table.withColumnRenamed(key, "_k")
    if key != "user_id":  # tables of movies and genres are small next to the ratings
        renamed = F.broadcast(renamed)
    cond = df[key].eqNullSafe(renamed["_k"]) if null_safe else df[key] == renamed["_k"]
    return df.join(renamed, cond, "left").drop("_k")


def curve_item_user(
    train: DataFrame, test: DataFrame, mu: float, grid: list[float] = QUARTER_GRID
) -> DataFrame:
    """Test RMSE of mean + movie + user effects, both regularized at each lambda."""
    item = _item_sums(train, mu)
    mu_lit = F.lit(float(mu))

    def plan(lams: list[float]) -> DataFrame:
        t = _with(train.select("user_id", "movie_id", "rating"), item, "movie_id")
        user = t.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("n_u"),
            *[
                F.sum(F.col("rating") - mu_lit - _shrink(F.col("s_i"), F.col("n_i"), lam)).alias(
                    _col("u", j)
                )
                for j, lam in enumerate(lams)
            ],
        )
        scored = _with(_with(test.select("user_id", "movie_id", "rating"), item, "movie_id"), user, "user_id")
        preds = [
            mu_lit
            + _shrink(F.col("s_i"), F.col("n_i"), lam)
            + _shrink(F.col(_col("u", j)), F.col("n_u"), lam)
            for j, lam in enumerate(lams)
        ]
        return _finish(
            scored.select(
                (F.col("n_i").isNotNull() & F.col("n_u").isNotNull()).alias("scored"),
                *[((p - F.col("rating")) ** 2).alias(_col("sq", j)) for j, p in enumerate(preds)],
            ),
            lams,
        )

    return _chunked(grid, plan)


def curve_genre_mixed(
    train: DataFrame, test: DataFrame, mu: float, lam3: float, grid: list[float] = QUARTER_GRID
) -> DataFrame:
    """Test RMSE of the fourth model, mixed residuals, over lambda4 with lambda3 fixed.

    With ``lambda3`` fixed no residual depends on ``lambda4``, so each effect
    needs just one sum and the whole grid is column arithmetic.
    """
    mu_lit = F.lit(float(mu))
    item = _item_sums(train, mu)
    t = _with(train.select("user_id", "movie_id", "rating", "genres"), item, "movie_id")
    user = t.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_u"),
        F.sum(F.col("rating") - mu_lit - _shrink(F.col("s_i"), F.col("n_i"), lam3)).alias("s_u"),
        F.sum(F.col("rating") - mu_lit - F.col("s_i") / F.col("n_i")).alias("s_u0"),
    )
    tg = _with(t, user, "user_id")
    genre = tg.groupBy("genres").agg(
        F.count(F.lit(1)).alias("n_g"),
        F.sum(
            F.col("rating") - mu_lit - F.col("s_i") / F.col("n_i") - F.col("s_u0") / F.col("n_u")
        ).alias("s_g"),
    )

    def plan(lams: list[float]) -> DataFrame:
        scored = _with(
            _with(
                _with(test.select("user_id", "movie_id", "rating", "genres"), item, "movie_id"),
                user.drop("s_u0"),
                "user_id",
            ),
            genre,
            "genres",
            null_safe=True,
        )
        preds = [
            mu_lit
            + _shrink(F.col("s_i"), F.col("n_i"), lam)
            + _shrink(F.col("s_u"), F.col("n_u"), lam)
            + _shrink(F.col("s_g"), F.col("n_g"), lam)
            for lam in lams
        ]
        return _finish(
            scored.select(
                (
                    F.col("n_i").isNotNull() & F.col("n_u").isNotNull() & F.col("n_g").isNotNull()
                ).alias("scored"),
                *[((p - F.col("rating")) ** 2).alias(_col("sq", j)) for j, p in enumerate(preds)],
            ),
            lams,
        )

    return _chunked(grid, plan)


def curve_genre_sequential(
    train: DataFrame, test: DataFrame, mu: float, grid: list[float] = QUARTER_GRID
) -> DataFrame:
    """Test RMSE of the fourth model fitted in sequence at one lambda, per lambda."""
    mu_lit = F.lit(float(mu))
    item = _item_sums(train, mu)

    def plan(lams: list[float]) -> DataFrame:
        t = _with(train.select("user_id", "movie_id", "rating", "genres"), item, "movie_id")
        bi = [_shrink(F.col("s_i"), F.col("n_i"), lam) for lam in lams]
        user = t.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("n_u"),
            *[F.sum(F.col("rating") - mu_lit - b).alias(_col("u", j)) for j, b in enumerate(bi)],
        )
        bu = [_shrink(F.col(_col("u", j)), F.col("n_u"), lam) for j, lam in enumerate(lams)]
        tg = _with(t, user, "user_id")
        genre = tg.groupBy("genres").agg(
            F.count(F.lit(1)).alias("n_g"),
            *[
                F.sum(F.col("rating") - mu_lit - bi[j] - bu[j]).alias(_col("g", j))
                for j in range(len(lams))
            ],
        )
        scored = _with(
            _with(
                _with(test.select("user_id", "movie_id", "rating", "genres"), item, "movie_id"),
                user,
                "user_id",
            ),
            genre,
            "genres",
            null_safe=True,
        )
        preds = [
            mu_lit + bi[j] + bu[j] + _shrink(F.col(_col("g", j)), F.col("n_g"), lam)
            for j, lam in enumerate(lams)
        ]
        return _finish(
            scored.select(
                (
                    F.col("n_i").isNotNull() & F.col("n_u").isNotNull() & F.col("n_g").isNotNull()
                ).alias("scored"),
                *[((p - F.col("rating")) ** 2).alias(_col("sq", j)) for j, p in enumerate(preds)],
            ),
            lams,
        )

    return _chunked(grid, plan, chunk=14)


def best_point(curve: DataFrame) -> DataFrame:
    """The row of smallest rmse, smallest lambda on ties; null rmse never wins."""
    return curve.where(F.col("rmse").isNotNull()).orderBy("rmse", "lambda").limit(1)


def flag_best(curve: DataFrame) -> DataFrame:
    """Add ``is_best``, true on exactly the best row (none if every rmse is null)."""
    best = (
        curve.where(F.col("rmse").isNotNull())
        .agg(F.min_by("lambda", F.struct("rmse", "lambda")).alias("_best_lambda"))
        .where(F.col("_best_lambda").isNotNull())
    )
    return curve.join(
        best,
        F.col("lambda") == F.col("_best_lambda"),
        "left",
    ).select(*curve.columns, F.col("_best_lambda").isNotNull().alias("is_best"))


def refine_upward(
    first: DataFrame,
    build: Callable[[int, list[float]], DataFrame],
    max_rounds: int,
    steps: int,
    first_grid: list[float] = QUARTER_GRID,
) -> DataFrame:
    """Extend a curve upward while its best point sits on the grid's upper edge.

    ``first`` is round 1, evaluated on ``first_grid``.  While a round's best
    lambda equals that round's largest lambda, ``build(round, grid)`` evaluates
    the next ``steps`` quarters above it, up to ``max_rounds`` rounds; a best at
    0 ends the search.  Each round costs one small job to find its best point,
    so ``build`` should write its curve.  Returns ``lambda, rmse, round,
    is_best``, where ``is_best`` marks the overall best (smallest lambda on ties).
    """
    rounds = [first.withColumn("round", F.lit(1))]
    grid = list(first_grid)
    for number in range(2, max_rounds + 1):
        best, _ = pick_lambda(rounds[-1].drop("round"))
        if best is None or best == 0 or best != grid[-1]:
            break
        grid = quarter_grid(grid[-1] + 0.25, steps)
        rounds.append(build(number, grid).withColumn("round", F.lit(number)))
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return flag_best(out).select("lambda", "rmse", F.col("round").cast("int"), "is_best")


def pick_lambda(curve: DataFrame) -> tuple[float | None, float | None]:
    """``(lambda, rmse)`` of the best point, fetched to the driver."""
    row = best_point(curve).first()
    return (None, None) if row is None else (row["lambda"], row["rmse"])
