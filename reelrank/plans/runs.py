"""Jobs that apply the saved model to new deliveries, and the end-to-end run."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import bias as bias_ops
from reelrank.operators import current as current_ops
from reelrank.plans import explore, ingest, models, splits
from reelrank.plans.project import complete_attempt, project_for


def score_rating_drop(spark: SparkSession, folder: str, fitted_on: str = "dev") -> DataFrame:
    """Score a delivered batch with the saved final bias model.

    The delivery's valid lines are reduced to the latest rating per pair and
    joined to the catalog's genres; ``known`` tells whether the model could
    score the pair.  ``fitted_on`` names another saved model than the one fitted
    on the development set: ``'merged'`` is the newest that
    :func:`incremental_bias_refresh` saved, ``'published'`` the newest that
    :func:`retrain_and_promote` chose.
    """
    p = project_for(spark, folder)
    if fitted_on == "dev":
        model = models.final_model(p)
    else:
        version = models.saved_models(p).latest("params", F.col("data") == fitted_on)
        if version is None:
            raise ValueError(f"no {fitted_on} model is saved for {folder}")
        model = models.read_model(p, version)
    delivered = current_ops.latest_per_pair(
        ingest.load_rating_lines(spark, folder).drop("line_no")
    ).select(*current_ops.RATING_COLUMNS)
    rows = delivered.join(p.catalog().select("movie_id", "genres"), "movie_id", "left")
    return model.predict(rows).select(
        "user_id",
        "movie_id",
        "rating",
        "prediction",
        F.col("prediction").isNotNull().alias("known"),
    )


def incremental_bias_refresh(
    spark: SparkSession, folder: str, lam3: float | None = None, lam4: float | None = None
) -> DataFrame:
    """Refit the final bias model on the ratings after a delivery is merged.

    The fit runs from scratch on the merged table: every effect is a sum over
    its group, and a delivery both adds and replaces ratings, so re-aggregating
    the merged table is the exact refresh; its cost is one pass with partial
    aggregation.  The new effect tables become the newest version of the saved
    model in one step, so readers see the old tables or the new ones.
    """
    p = project_for(spark, folder)
    lam3 = p.lambda3() if lam3 is None else lam3
    lam4 = p.lambda4() if lam4 is None else lam4

    def refresh() -> int:
        genres = p.catalog().select("movie_id", "genres")
        data = ingest.after_deliveries(p).current().join(F.broadcast(genres), "movie_id", "left")
        mu, n = bias_ops.global_mean(data)
        return models.save_model(p, bias_ops.fit_mixed(data, mu, n, lam3, lam4), "merged", p.signature)

    version = p.scalar(f"refreshed_model/{lam3}/{lam4}", refresh)
    return models.saved_models(p).read("effects", version)


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Tune and fit the bias model anew after a delivery, and publish it if it beats the current one.

    Both models predict the delivered ratings that the new split holds out for
    validation, which neither has seen.  Errors are compared over the rows that
    both can score.  The new model is published if its error is lower, else the
    current one stays; readers see the change only when the comparison is done.
    """
    p = project_for(spark, folder)
    merged = ingest.merged_with_delivery(p)

    def compare() -> DataFrame:
        after = ingest.after_deliveries(p)
        candidates = {"current": models.final_model(p), "retrained": models.dev_models(after)["reg_genre"]}
        delivered = merged.where("source = 'delivery'").select(*current_ops.PAIR)
        rows = after.validation().join(delivered, current_ops.PAIR, "left_semi")
        scored = bias_ops.predict_side_by_side(rows, list(candidates.values()), list(candidates))
        both = F.col("current").isNotNull() & F.col("retrained").isNotNull()
        found = scored.agg(
            F.count("*").alias("n"),
            *[F.count(name).alias(f"{name}_scored") for name in candidates],
            *[
                F.sqrt(F.avg(F.when(both, (F.col(name) - F.col("rating")) ** 2))).alias(f"{name}_rmse")
                for name in candidates
            ],
        ).first()
        better = found["n"] > 0 and found["retrained_rmse"] is not None and found["retrained_rmse"] < found["current_rmse"]
        chosen = "retrained" if better else "current"
        models.save_model(p, candidates[chosen], "published", p.signature)
        return spark.createDataFrame(
            [
                (name, float(model.lambdas["lambda3"]), float(model.lambdas["lambda4"]), found["n"],
                 found[f"{name}_scored"], found[f"{name}_rmse"], name == chosen)
                for name, model in candidates.items()
            ],
            "model string, lambda3 double, lambda4 double, n bigint, n_scored bigint, rmse double, published boolean",
        )

    return p.stored("results/promotion", compare)


def full_evaluation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole project and report each step's output path, rows and seconds.

    Loads, cleans and enriches the ratings, splits them, profiles the
    development set, tunes and validates the bias models and the matrix
    factorization, ranks predictions, merges the deliveries, and writes every
    result under the run's storage folder.
    """
    from reelrank.plans import factorization as mf

    p = project_for(spark, folder)
    steps = [
        ("catalog", ingest.load_movie_catalog),
        ("catalog_rejects", ingest.catalog_rejects),
        ("clean_ratings", ingest.clean_ratings),
        ("enrich_ratings", ingest.enrich_ratings),
        ("ratings_quality_report", ingest.ratings_quality_report),
        ("three_way_split", splits.three_way_split),
        ("split_summary", splits.split_summary),
        ("split_stratum_counts", splits.split_stratum_counts),
        ("top_genres", explore.top_genres),
        ("ratings_per_year", explore.ratings_per_year),
        ("rating_distribution", explore.rating_distribution),
        ("item_popularity_histogram", explore.item_popularity_histogram),
        ("user_activity_histogram", explore.user_activity_histogram),
        ("user_effect_histogram", explore.user_effect_histogram),
        ("lambda_curve_item_user", models.lambda_curve_item_user),
        ("lambda_curve_genre", models.lambda_curve_genre),
        ("best_lambda", models.best_lambda),
        ("leaderboard_test_bias", models.leaderboard_test_bias),
        ("refit_dev", models.refit_dev),
        ("leaderboard_validation", mf.leaderboard_validation),
        ("rmse_by_user_activity", models.rmse_by_user_activity),
        ("rmse_by_movie_popularity", models.rmse_by_movie_popularity),
        ("best_by_bias", models.best_by_bias),
        ("worst_by_bias", models.worst_by_bias),
        ("best_by_factorization", mf.best_by_factorization),
        ("worst_by_factorization", mf.worst_by_factorization),
        ("upsert_rating_drop", ingest.upsert_rating_drop),
        ("merge_archive_drops", ingest.merge_archive_drops),
        ("archive_rejects", ingest.archive_rejects),
    ]
    rows = []
    for name, job in steps:
        start = time.perf_counter()
        result = p.stored(f"evaluation/{name}", lambda job=job: job(spark, folder))
        path = complete_attempt(spark, p.path(f"evaluation/{name}"))
        n = result.count()
        rows.append((name, path, int(n), round(time.perf_counter() - start, 3)))
    return spark.createDataFrame(rows, "step string, output string, n_rows bigint, seconds double")
