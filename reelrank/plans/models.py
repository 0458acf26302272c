"""Bias-model jobs: fit, score, tune, compare and apply the additive models.

Models are fitted on the training split and scored on test, then refitted on
the whole development set (train and test) with the lambdas chosen on test and
scored on validation.  The four models are:

1. mean + movie + user effects;
2. the same plus a genre-combination effect;
3. regularized movie and user effects at ``lambda3``;
4. regularized movie, user and genre effects at ``(lambda3, lambda4)`` with
   the residuals mixed as the project's original code fits them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.time import utc_year
from reelrank.operators import bias as bias_ops
from reelrank.operators import metrics
from reelrank.operators import tuning as tuning_ops
from reelrank.operators.common import global_row_number
from reelrank.operators.top_scores import first_unrated
from reelrank.plans.project import Project, input_signature, project_for
from reelrank.plans.storage import VersionedTable

SCORED = ["user_id", "movie_id", "rating", "prediction"]
TOP_K = 10
# Leaderboard labels as the project reports them.
TEST_LABELS = [
    "Lineal mov+us",
    "Linear mov+us+gen",
    "Regularization mov+us",
    "Regularization mov+us+gen",
]
VALIDATION_LABELS = ["Lineal mov+us", "Linear mov+us+gen", "REg mov+us", "REg mov+us+gen"]
MAX_REFINE_ROUNDS = 20
REFINE_STEPS = 40


# -- effects on train ------------------------------------------------------------------


def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean training rating and training row count."""
    return project_for(spark, folder).train().agg(
        F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")
    )


def _effect(p: Project, kind: str, part: str, lam3: float = 0.0, lam4: float = 0.0) -> DataFrame:
    return p.model("train", kind, lam3, lam4).effects[part]


def item_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's mean deviation from the training mean."""
    t = _effect(project_for(spark, folder), "plain", "movie")
    return t.select("movie_id", "n", F.col("effect").alias("b_i"))


def user_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's mean residual after the mean and movie effect."""
    t = _effect(project_for(spark, folder), "plain", "user")
    return t.select("user_id", "n", F.col("effect").alias("b_u"))


def genre_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre combination's mean residual after mean, movie and user effects."""
    t = _effect(project_for(spark, folder), "plain_genre", "genre")
    return t.select("genres", "n", F.col("effect").alias("b_g"))


def item_effects_reg(spark: SparkSession, folder: str, lam: float | None = None) -> DataFrame:
    """Regularized movie effects ``sum(r - mu) / (n + lam)``; ``lam`` defaults to the chosen lambda3."""
    p = project_for(spark, folder)
    t = _effect(p, "reg", "movie", lam3=p.lambda3() if lam is None else lam)
    return t.select("movie_id", "n", F.col("effect").alias("b_i"))


def user_effects_reg(spark: SparkSession, folder: str, lam: float | None = None) -> DataFrame:
    """Regularized user effects on the residual of movie effects at the same ``lam``, lambda3 by default."""
    p = project_for(spark, folder)
    t = _effect(p, "reg", "user", lam3=p.lambda3() if lam is None else lam)
    return t.select("user_id", "n", F.col("effect").alias("b_u"))


def _lambdas(p: Project, lam3: float | None, lam4: float | None) -> tuple[float, float]:
    return (p.lambda3() if lam3 is None else lam3, p.lambda4() if lam4 is None else lam4)


def genre_effects_reg(
    spark: SparkSession, folder: str, lam3: float | None = None, lam4: float | None = None
) -> DataFrame:
    """The fourth model's effects, long form; lambdas default to the chosen ones."""
    p = project_for(spark, folder)
    lam3, lam4 = _lambdas(p, lam3, lam4)
    return p.model("train", "reg_genre", lam3, lam4).to_table(with_mean=False)


# -- predictions on test -----------------------------------------------------------------


def predict_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Every test rating predicted by the training mean."""
    p = project_for(spark, folder)
    mu, _ = p.mean_of("train")
    return p.test().select("user_id", "movie_id", "rating", F.lit(float(mu)).alias("prediction"))


def _predict(p: Project, which: str, kind: str, rows: DataFrame, lam3=0.0, lam4=0.0) -> DataFrame:
    return p.model(which, kind, lam3, lam4).predict(rows).select(*SCORED)


def predict_item_user(spark: SparkSession, folder: str) -> DataFrame:
    """Test ratings scored by mean + movie + user effects (model 1)."""
    p = project_for(spark, folder)
    return _predict(p, "train", "plain", p.test())


def predict_item_user_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Test ratings scored with the genre effect added (model 2)."""
    p = project_for(spark, folder)
    return _predict(p, "train", "plain_genre", p.test())


def predict_item_user_reg(spark: SparkSession, folder: str, lam3: float | None = None) -> DataFrame:
    """Test ratings scored by regularized movie and user effects (model 3)."""
    p = project_for(spark, folder)
    lam3 = p.lambda3() if lam3 is None else lam3
    return _predict(p, "train", "reg", p.test(), lam3)


def predict_item_user_genre_reg(
    spark: SparkSession, folder: str, lam3: float | None = None, lam4: float | None = None
) -> DataFrame:
    """Test ratings scored by the fourth model, mixed residuals (model 4)."""
    p = project_for(spark, folder)
    lam3, lam4 = _lambdas(p, lam3, lam4)
    return _predict(p, "train", "reg_genre", p.test(), lam3, lam4)


def sequential_lambda(p: Project) -> float:
    """The lambda of the sequential fourth model's own best test RMSE."""
    return p.scalar(
        "lambda_sequential", lambda: tuning_ops.pick_lambda(p.curve_genre_sequential())[0]
    )


def predict_item_user_genre_reg_sequential(
    spark: SparkSession, folder: str, lam4: float | None = None
) -> DataFrame:
    """Test ratings scored by the fourth model fitted in sequence at one lambda."""
    p = project_for(spark, folder)
    lam4 = sequential_lambda(p) if lam4 is None else lam4
    return _predict(p, "train", "sequential", p.test(), 0.0, lam4)


def rmse_metric(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of model 1 on test, null if any row is unscored."""
    return metrics.rmse(predict_item_user(spark, folder))


def error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MAE, MSE and RMSE of model 4 on test."""
    return metrics.error_metrics(predict_item_user_genre_reg(spark, folder))


# -- tuning --------------------------------------------------------------------------------


def lambda_curve_item_user(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of model 3 over lambda = 0, 0.25, ..., 10."""
    return project_for(spark, folder).curve_item_user()


def lambda_curve_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of model 4 over lambda4 = 0, 0.25, ..., 10 at the chosen lambda3."""
    return project_for(spark, folder).curve_genre()


def lambda_curve_genre_sequential(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of the sequential fourth model over lambda = 0, 0.25, ..., 10."""
    return tuning_ops.flag_best(project_for(spark, folder).curve_genre_sequential())


def best_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """The best lambda of each curve, flagged when it lies on the grid's edge."""
    p = project_for(spark, folder)
    lo, hi = tuning_ops.QUARTER_GRID[0], tuning_ops.QUARTER_GRID[-1]

    def best(curve: DataFrame, model: str) -> DataFrame:
        return tuning_ops.best_point(curve).select(
            F.lit(model).alias("model"),
            "lambda",
            "rmse",
            F.col("lambda").isin(lo, hi).alias("at_edge"),
        )

    return best(p.curve_item_user(), "reg_item_user").unionByName(
        best(p.curve_genre(), "reg_item_user_genre")
    )


def refine_lambda_search(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the lambda3 grid upward while the best point sits on its upper edge."""
    p = project_for(spark, folder)
    mu, _ = p.mean_of("train")

    def build(number: int, grid: list[float]) -> DataFrame:
        return p.stored(
            f"curves/item_user_round_{number}",
            lambda: tuning_ops.curve_item_user(p.train(), p.test(), mu, grid),
        )

    return tuning_ops.refine_upward(p.curve_item_user(), build, MAX_REFINE_ROUNDS, REFINE_STEPS)


def lambda_curve_genre_refined(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the lambda4 grid of model 4 upward while its best point sits on the upper edge.

    Round 1 is the curve of ``lambda_curve_genre``; lambda3 stays at the value
    chosen on the first lambda3 grid, as in the fitted fourth model.
    """
    p = project_for(spark, folder)
    mu, _ = p.mean_of("train")
    lam3 = p.lambda3()

    def build(number: int, grid: list[float]) -> DataFrame:
        return p.stored(
            f"curves/genre_mixed_round_{number}",
            lambda: tuning_ops.curve_genre_mixed(p.train(), p.test(), mu, lam3, grid),
        )

    return tuning_ops.refine_upward(p.curve_genre(), build, MAX_REFINE_ROUNDS, REFINE_STEPS)


# -- leaderboards --------------------------------------------------------------------------


def _scores(p: Project, name: str, rows: DataFrame, labels: list[str], fitted: list[bias_ops.BiasModel]) -> DataFrame:
    """``position, method, user_id, movie_id, rating, prediction`` of every row and model.

    All models' predictions of a row are written side by side, once.
    """
    columns = [f"model_{i}" for i in range(1, len(labels) + 1)]
    wide = p.stored(
        f"scores/{name}",
        lambda: bias_ops.predict_side_by_side(rows.select("user_id", "movie_id", "rating", "genres"), fitted, columns),
    )
    each = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(label).alias("method"), F.col(column).alias("prediction"))
            for i, (label, column) in enumerate(zip(labels, columns), 1)
        ]
    )
    return wide.select("user_id", "movie_id", "rating", F.inline(each))


def _board(p: Project, scores: DataFrame, labels: list[str]) -> DataFrame:
    """RMSE of each labelled model, null where a row has no prediction or there are no rows."""
    methods = p.spark.createDataFrame(list(enumerate(labels, 1)), "position int, method string")
    by_method = metrics.rmse_by(scores, "position").select("position", "rmse")
    return methods.join(by_method, "position", "left").orderBy("position")


def test_bias_scores(p: Project) -> DataFrame:
    """Every test rating scored by each of the four models fitted on train."""
    lam3, lam4 = _lambdas(p, None, None)
    fitted = [
        p.model("train", "plain"),
        p.model("train", "plain_genre"),
        p.model("train", "reg", lam3),
        p.model("train", "reg_genre", lam3, lam4),
    ]
    return _scores(p, "test_bias", p.test(), TEST_LABELS, fitted)


def leaderboard_test_bias(spark: SparkSession, folder: str) -> DataFrame:
    """The four bias models ranked by test RMSE, fitted on train."""
    p = project_for(spark, folder)
    return _board(p, test_bias_scores(p), TEST_LABELS)


def dev_models(p: Project) -> dict[str, bias_ops.BiasModel]:
    """The models refitted on dev with the lambdas chosen on test."""
    lam3, lam4 = _lambdas(p, None, None)
    return {
        "plain": p.model("dev", "plain_genre"),
        "reg": p.model("dev", "reg", lam3),
        "reg_genre": p.model("dev", "reg_genre", lam3, lam4),
    }


def refit_dev(spark: SparkSession, folder: str) -> DataFrame:
    """All bias-model effects refitted on the development set, long form."""
    p = project_for(spark, folder)
    parts = [
        model.to_table().select(F.lit(name).alias("model"), "*")
        for name, model in dev_models(p).items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validation_bias_scores(p: Project) -> DataFrame:
    """Every validation rating scored by each of the four models refitted on dev."""
    models = dev_models(p)
    plain = models["plain"]
    item_user = bias_ops.BiasModel(
        plain.mu, plain.n, {k: plain.effects[k] for k in ("movie", "user")}
    )
    fitted = [item_user, plain, models["reg"], models["reg_genre"]]
    return _scores(p, "validation_bias", p.validation(), VALIDATION_LABELS, fitted)


def _rmse_by_activity(spark: SparkSession, folder: str, key: str, count_name: str) -> DataFrame:
    """Validation RMSE of each refitted bias model per power-of-ten band of ``key``'s dev ratings."""
    p = project_for(spark, folder)
    band = F.floor(F.log10(F.count(F.lit(1)))).cast("int").alias("band")
    bands = p.dev().groupBy(key).agg(band)
    members = p.validation().select(key).distinct().join(bands, key, "left")
    members = members.groupBy("band").agg(F.count(key).alias(count_name))
    banded = validation_bias_scores(p).join(bands, key, "left")
    return (
        metrics.rmse_by(banded, "position", "method", "band")
        .join(members, "band", "left")
        .select(
            "position",
            "method",
            "band",
            F.pow(F.lit(10), F.col("band")).cast("bigint").alias("min_ratings"),
            (F.pow(F.lit(10), F.col("band") + 1) - 1).cast("bigint").alias("max_ratings"),
            F.col(count_name).cast("bigint").alias(count_name),
            "n",
            "n_scored",
            "rmse",
        )
    )


def rmse_by_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of each refitted bias model per band of user activity.

    A user's band is the power of ten of their rating count in the development
    set (band 0: 1-9 ratings, band 1: 10-99, ...), the set the models were
    refitted on, so the table shows how much worse each model does for users
    with few ratings.  Columns: ``position, method, band, min_ratings,
    max_ratings, n_users, n, n_scored, rmse``; rmse is null for a band with an
    unscored row.
    """
    return _rmse_by_activity(spark, folder, "user_id", "n_users")


def rmse_by_movie_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of each refitted bias model per band of movie popularity.

    As :func:`rmse_by_user_activity`, with bands of each movie's rating count in
    the development set: the rarely rated movies that regularization shrinks.
    Columns: ``position, method, band, min_ratings, max_ratings, n_movies, n,
    n_scored, rmse``.
    """
    return _rmse_by_activity(spark, folder, "movie_id", "n_movies")


def leaderboard_validation_bias(spark: SparkSession, folder: str) -> DataFrame:
    """The four bias models refitted on dev and ranked by validation RMSE."""
    p = project_for(spark, folder)
    return _board(p, validation_bias_scores(p), VALIDATION_LABELS)


def meets_target(spark: SparkSession, folder: str) -> DataFrame:
    """Each validated bias model judged against the RMSE target 0.8649."""
    return metrics.meets_target(leaderboard_validation_bias(spark, folder))


# -- the final model -------------------------------------------------------------------------


def saved_models(p: Project) -> VersionedTable:
    """All saved versions of the final model: those fitted on dev, and refreshed ones."""
    return VersionedTable(p.spark, f"{p.lasting}/models/final_bias")


def save_model(p: Project, model: bias_ops.BiasModel, data: str, inputs: str) -> int:
    """Save ``model``, fitted on ``data`` (``'dev'`` or ``'merged'``) or ``'published'``, as the newest version.

    ``inputs`` is the signature of the files that it was fitted on.
    """
    params = [(data, inputs, float(model.lambdas["lambda3"]), float(model.lambdas["lambda4"]))]
    schema = "data string, inputs string, lambda3 double, lambda4 double"
    return saved_models(p).publish({"effects": model.to_table(), "params": p.spark.createDataFrame(params, schema)})


def read_model(p: Project, version: int) -> bias_ops.BiasModel:
    """The final model as saved in ``version``."""
    params = saved_models(p).read("params", version).first()
    lambdas = {name: params[name] for name in ("lambda3", "lambda4")}
    return bias_ops.BiasModel.from_table(saved_models(p).read("effects", version), lambdas)


def final_model(p: Project) -> bias_ops.BiasModel:
    """Model 4 refitted on dev with the chosen lambdas, read from its saved version.

    It is fitted and saved when there is none for the ratings and catalog as
    they are now.  New deliveries alone don't cause a fit.
    """
    def saved() -> bias_ops.BiasModel:
        inputs = input_signature(p.spark, *[f"{p.source}/{name}.parquet" for name in ("ratings", "movie_lines")])
        version = saved_models(p).latest("params", (F.col("data") == "dev") & (F.col("inputs") == inputs))
        if version is None:
            version = save_model(p, dev_models(p)["reg_genre"], "dev", inputs)
        return read_model(p, version)

    return p.scalar("final_model", saved)


def fit_bias_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the final model on dev and save its effect tables with its lambdas."""
    return final_model(project_for(spark, folder)).to_table()


def backtest_by_year(
    spark: SparkSession, folder: str, lam3: float | None = None, lam4: float | None = None
) -> DataFrame:
    """Error of the final model in each calendar year, fitted on all earlier years.

    This is how the model would have done in use.  ``rmse_mean`` is the error of
    predicting the earlier mean for the same rows.  Ratings are written by year,
    so each fit reads its years only; each year's result is written too, and a
    stopped run goes on with the years still missing.
    """
    p = project_for(spark, folder)
    lam3, lam4 = _lambdas(p, lam3, lam4)
    genres = F.broadcast(p.catalog().select("movie_id", "genres"))
    year = utc_year(F.col("epoch_seconds")).alias("year")
    rows = p.stored(
        "backtest/ratings",
        lambda: p.dealt_by_user(p.current()).join(genres, "movie_id", "left").select(
            "user_id", "movie_id", "rating", "genres", year
        ),
        partition_by=["year"],
        by_user=True,
    )

    def tested(year: int) -> DataFrame:
        past = rows.where(F.col("year") < year)
        mu, n_past = bias_ops.global_mean(past)
        scored = bias_ops.fit_mixed(past, mu, n_past, lam3, lam4).predict(rows.where(F.col("year") == year))
        known, rating = F.col("prediction").isNotNull(), F.col("rating")
        return scored.agg(
            F.lit(year).alias("year"),
            F.lit(n_past).cast("bigint").alias("n_past"),
            F.count("*").alias("n"),
            F.count("prediction").alias("n_scored"),
            F.sqrt(F.avg((F.col("prediction") - rating) ** 2)).alias("rmse"),
            F.sqrt(F.avg(F.when(known, (F.lit(mu) - rating) ** 2))).alias("rmse_mean"),
        )

    years = sorted(r["year"] for r in rows.select("year").distinct().collect())
    results = [p.stored(f"backtest/{lam3}_{lam4}/{year}", lambda: tested(year)) for year in years[1:]]
    schema = "year int, n_past bigint, n bigint, n_scored bigint, rmse double, rmse_mean double"
    return reduce(DataFrame.unionByName, results, spark.createDataFrame([], schema))


def _ranked_validation(spark: SparkSession, folder: str, descending: bool) -> DataFrame:
    p = project_for(spark, folder)
    scored = final_model(p).predict(p.validation())
    order = (
        [F.desc_nulls_last("prediction")] if descending else [F.asc_nulls_last("prediction")]
    ) + [F.asc("user_id"), F.asc("movie_id")]
    top = scored.orderBy(*order).limit(TOP_K)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "title",
        "user_id",
        "movie_id",
        "prediction",
    )


def best_by_bias(spark: SparkSession, folder: str) -> DataFrame:
    """The ten validation ratings with the highest final-model prediction."""
    return _ranked_validation(spark, folder, descending=True)


def worst_by_bias(spark: SparkSession, folder: str) -> DataFrame:
    """The ten validation ratings with the lowest final-model prediction."""
    return _ranked_validation(spark, folder, descending=False)


def recommend_by_bias(spark: SparkSession, folder: str) -> DataFrame:
    """For each user, the ten unrated movies with the highest final-model prediction.

    A prediction is ``mu + b_u + s_m`` with ``s_m = b_i + b_g`` depending on the
    movie only, so every user ranks movies in the same global order.  A user's
    top ten are the first places of that order that their own ratings leave free,
    so users are never paired with movies that they have rated or won't be shown.
    """
    p = project_for(spark, folder)
    model = final_model(p)
    genre = model.effects["genre"]
    movies = (
        model.effects["movie"]
        .select("movie_id", F.col("effect").alias("b_i"))
        .join(p.catalog().select("movie_id", "genres"), "movie_id", "left")
    )
    movies = bias_ops.join_effect(movies, genre, "genre", "b_g").select(
        "movie_id", (F.col("b_i") + F.coalesce(F.col("b_g"), F.lit(0.0))).alias("s")
    )
    ranked = p.stored(
        "recommend/movie_order",
        lambda: global_row_number(
            movies, [F.desc("s"), F.asc("movie_id")], p.persist_as("recommend"), "order_rank", "sorted"
        ),
    )
    rated = p.current().select("user_id", "movie_id")
    users = model.effects["user"].select("user_id", F.col("effect").alias("b_u"))
    return first_unrated(ranked, users, rated, TOP_K).select(
        "user_id", "rank", "movie_id", (F.lit(float(model.mu)) + F.col("b_u") + F.col("s")).alias("prediction")
    )
