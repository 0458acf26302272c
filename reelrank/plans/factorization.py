"""Matrix-factorization jobs: id maps, tuning, training, scoring and ranking.

Two models are built per input folder: one tuned and trained on the training
split (scored on test), and one tuned again and trained on the development set
(scored on validation).  Each is saved; a re-run after a stop loads the saved
model instead of training again.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators import current as current_ops
from reelrank.operators import factorization as mf
from reelrank.operators import metrics
from reelrank.operators.top_scores import top_movies, top_unrated
from reelrank.plans import ingest, models
from reelrank.plans.project import Project, path_exists, project_for

TOP_K = 10
TUNING_SCHEMA = "rank int, l2_user double, l2_item double, cv_rmse double, is_best boolean"


def _rows(p: Project, which: str) -> DataFrame:
    return p.train() if which == "train" else p.dev()


def id_maps(p: Project, which: str) -> tuple[DataFrame, DataFrame]:
    """Saved ``user_id -> user_index`` and ``movie_id -> movie_index`` maps of a fit set."""
    rows = _rows(p, which)
    persist = p.persist_as(f"als/{which}/ids")
    users = p.stored(
        f"als/{which}/user_map", lambda: mf.id_map(rows, "user_id", "user_index", persist, "users")
    )
    movies = p.stored(
        f"als/{which}/movie_map",
        lambda: mf.id_map(rows, "movie_id", "movie_index", persist, "movies"),
    )
    return users, movies


def triplets(p: Project, which: str) -> DataFrame:
    users, movies = id_maps(p, which)
    return p.stored(f"als/{which}/triplets", lambda: mf.triplets(_rows(p, which), users, movies))


def tuning(p: Project, which: str) -> DataFrame:
    """Cross-validated RMSE of every candidate, written once per fit set."""

    def build() -> DataFrame:
        rows = mf.cross_validate(
            triplets(p, which), saved=lambda name, compute: p.saved_number(f"als/{which}/fits/{name}", compute)
        )
        best = mf.best_candidate(rows)
        return p.spark.createDataFrame(
            [(r, u, i, m, (r, u, i, m) == best) for r, u, i, m in rows], TUNING_SCHEMA
        )

    return p.stored(f"als/{which}/tuning", build)


def trained(p: Project, which: str) -> ALSModel:
    """The model trained with the best candidate for 20 iterations, saved and reused."""

    def load() -> ALSModel:
        path = p.path(f"als/{which}/model")
        if path_exists(p.spark, f"{path}/metadata/_SUCCESS"):
            return ALSModel.load(path)
        best = tuning(p, which).where("is_best").first()
        model = mf.fit(triplets(p, which), best["rank"], mf.reg_param(best["l2_user"], best["l2_item"]))
        model.write().overwrite().save(path)
        return ALSModel.load(path)

    return p.scalar(f"als/{which}/model", load)


def factor_table(p: Project, which: str) -> DataFrame:
    users, movies = id_maps(p, which)
    return p.stored(
        f"als/{which}/factors", lambda: mf.factors(trained(p, which), users, movies)
    )


def scored(p: Project, which: str, rows: DataFrame) -> DataFrame:
    return mf.score(rows, factor_table(p, which))


def rating_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Training ratings as user index, movie index and rating, with saved id maps."""
    return triplets(project_for(spark, folder), "train")


def tune_factorization(spark: SparkSession, folder: str) -> DataFrame:
    """5-fold cross-validated RMSE over ranks 10, 20, 30 and L2 penalties 0.01, 0.1."""
    return tuning(project_for(spark, folder), "train")


def fit_factorization(spark: SparkSession, folder: str) -> DataFrame:
    """Train the best candidate for 20 iterations on train; RMSE on train and test."""
    p = project_for(spark, folder)
    best = tuning(p, "train").where("is_best").first()
    train_rmse = metrics.rmse(scored(p, "train", p.train())).first()["rmse"]
    test_rmse = metrics.rmse(scored(p, "train", p.test())).first()["rmse"]
    return spark.createDataFrame(
        [(best["rank"], best["l2_user"], best["l2_item"], mf.TRAIN_ITERATIONS, train_rmse, test_rmse)],
        "rank int, l2_user double, l2_item double, iterations int, train_rmse double, test_rmse double",
    )


def predict_factorization(spark: SparkSession, folder: str) -> DataFrame:
    """Test ratings scored by the factorization trained on train (model 5)."""
    p = project_for(spark, folder)
    return scored(p, "train", p.test()).select("user_id", "movie_id", "rating", "prediction")


def export_factors(spark: SparkSession, folder: str) -> DataFrame:
    """The trained user and movie factor vectors keyed by the original ids (written)."""
    p = project_for(spark, folder)
    table = factor_table(p, "train")
    p.stored("als/train/export/user_factors", lambda: table.where("kind = 'user'"))
    p.stored("als/train/export/movie_factors", lambda: table.where("kind = 'movie'"))
    return table


def recommend_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Each training user's ten movies with the highest factorization score."""
    p = project_for(spark, folder)
    return top_movies(factor_table(p, "train"), TOP_K, p.persist_as("als/train/top"))


def recommend_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unrated movies for each user first seen in a delivery, without training again.

    The saved model's movie factors stay as they are; each new user's vector is
    solved from the ratings delivered for them.  ``n_ratings`` counts those used.
    """
    p = project_for(spark, folder)
    delivered = current_ops.latest_per_pair(ingest.load_rating_lines(spark, folder).drop("line_no"))
    rated = p.stored("als/new_users/ratings", lambda: delivered.join(p.current().select("user_id"), "user_id", "left_anti"))
    best = tuning(p, "train").where("is_best").first()
    table = factor_table(p, "train")
    reg = mf.reg_param(best["l2_user"], best["l2_item"])
    users = p.stored("als/new_users/factors", lambda: mf.fold_in(rated, table, reg))
    vectors = users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "factors")
    top = top_unrated(vectors.unionByName(table.where("kind = 'movie'")), rated, TOP_K, p.persist_as("als/new_users/top"))
    return top.join(users, "user_id").select("user_id", "rank", "movie_id", "n_ratings", "score")


def _ranked_validation(spark: SparkSession, folder: str, descending: bool) -> DataFrame:
    p = project_for(spark, folder)
    rows = scored(p, "dev", p.validation())
    order = (
        [F.desc_nulls_last("prediction")] if descending else [F.asc_nulls_last("prediction")]
    ) + [F.asc("user_id"), F.asc("movie_id")]
    top = rows.orderBy(*order).limit(TOP_K)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "title",
        "user_id",
        "movie_id",
        "prediction",
    )


def best_by_factorization(spark: SparkSession, folder: str) -> DataFrame:
    """The ten validation ratings with the highest prediction of the dev-trained factorization."""
    return _ranked_validation(spark, folder, descending=True)


def worst_by_factorization(spark: SparkSession, folder: str) -> DataFrame:
    """The ten validation ratings with the lowest prediction of the dev-trained factorization."""
    return _ranked_validation(spark, folder, descending=False)


def leaderboard_test(spark: SparkSession, folder: str) -> DataFrame:
    """The four bias models and the tuned factorization ranked by test RMSE."""
    p = project_for(spark, folder)
    bias = models.leaderboard_test_bias(spark, folder)
    factorized = metrics.rmse(scored(p, "train", p.test())).select(
        F.lit(5).alias("position"), F.lit("Matrix factorization").alias("method"), "rmse"
    )
    return bias.unionByName(factorized)


def leaderboard_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The final validation leaderboard of all five models with the target check.

    The split, the effect tables and this leaderboard are written; the
    factorization model is saved.
    """
    p = project_for(spark, folder)
    bias = models.leaderboard_validation_bias(spark, folder)
    factorized = metrics.rmse(scored(p, "dev", p.validation())).select(
        F.lit(5).alias("position"), F.lit("Matrix fact").alias("method"), "rmse"
    )
    board = metrics.meets_target(bias.unionByName(factorized))
    models.final_model(p)
    return p.stored("results/leaderboard_validation", lambda: board)
