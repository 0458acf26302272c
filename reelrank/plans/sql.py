"""SQL that states exactly what some jobs return, as DuckDB queries over the raw tables.

The raw tables are visible as views named ``ratings``, ``movie_lines``,
``rating_lines`` and ``archives``.  Each constant restates one job's result
from its definition, independently of the Spark code, and serves as that job's
reference in tests.  The shared steps (catalog, current ratings, enriched
ratings, the split) are common table expressions reused by the constants.
"""

from __future__ import annotations

# -- shared steps ----------------------------------------------------------------------

CATALOG_PARSE_CTE = r"""
catalog_text AS (
  SELECT line_no, line, regexp_replace(line, '^[ \t]+|[ \t\r]+$', '', 'g') AS text
  FROM movie_lines
),
catalog_parsed AS (
  SELECT line_no, line, text,
         split_part(text, '::', 1) AS id_text,
         split_part(text, '::', 2) AS title,
         CASE WHEN len(string_split(text, '::')) >= 3
              THEN substr(text, length(split_part(text, '::', 1))
                                + length(split_part(text, '::', 2)) + 5)
              ELSE '' END AS genres
  FROM catalog_text
),
catalog_valid AS (
  SELECT line_no, CAST(id_text AS BIGINT) AS movie_id, title, genres
  FROM catalog_parsed
  WHERE text <> '' AND regexp_full_match(id_text, '[0-9]+')
    AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
),
catalog AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn
    FROM catalog_valid) WHERE rn = 1
)"""

CURRENT_CTE = r"""
current_ratings AS (
  SELECT user_id, movie_id, rating, epoch_seconds FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY epoch_seconds DESC, rating DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL AND epoch_seconds IS NOT NULL) WHERE rn = 1
)"""

ENRICHED_CTE = r"""
enriched AS (
  SELECT r.user_id, r.movie_id, r.rating,
         make_timestamp(r.epoch_seconds * 1000000) AS rated_at, c.title, c.genres
  FROM current_ratings r LEFT JOIN catalog c USING (movie_id)
)"""


def _holdout_level(name: str, source: str, salt: str) -> str:
    """CTEs ``<name>_strata`` and ``<name>`` for one stratified, repaired hold-out."""
    return rf"""
{name}_q AS (
  SELECT MIN(rating) AS q0, quantile_cont(rating, 0.25) AS q1,
         quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3
  FROM {source}
),
{name}_strata AS (
  SELECT s.*,
         CAST(rating > q1 AND q1 > q0 AS INT) + CAST(rating > q2 AND q2 > q1 AS INT)
           + CAST(rating > q3 AND q3 > q2 AS INT) AS stratum,
         md5('1:{salt}:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)) AS draw
  FROM {source} s, {name}_q
),
{name}_drawn AS (
  SELECT *, (ROW_NUMBER() OVER (PARTITION BY stratum ORDER BY draw, user_id, movie_id) - 1) * 10
              < COUNT(*) OVER (PARTITION BY stratum) AS drawn
  FROM {name}_strata
),
{name}_known_movies AS (SELECT DISTINCT movie_id FROM {name}_drawn WHERE NOT drawn),
{name}_known_users AS (SELECT DISTINCT user_id FROM {name}_drawn WHERE NOT drawn),
{name} AS (
  SELECT d.*,
         d.drawn AND m.movie_id IS NOT NULL AND u.user_id IS NOT NULL AS held_out,
         d.drawn AND NOT (m.movie_id IS NOT NULL AND u.user_id IS NOT NULL) AS moved,
         CASE WHEN d.drawn AND m.movie_id IS NULL THEN 'movie'
              WHEN d.drawn AND u.user_id IS NULL THEN 'user' END AS reason
  FROM {name}_drawn d
  LEFT JOIN {name}_known_movies m ON d.movie_id = m.movie_id
  LEFT JOIN {name}_known_users u ON d.user_id = u.user_id
)"""


SPLIT_CTE = (
    _holdout_level("outer_level", "enriched", "holdout")
    + r""",
dev AS (
  SELECT user_id, movie_id, rating, rated_at, title, genres
  FROM outer_level WHERE NOT held_out
),"""
    + _holdout_level("inner_level", "dev", "inner")
    + r""",
split AS (
  SELECT user_id, movie_id, rating, rated_at, title, genres,
         CASE WHEN held_out THEN 'test' ELSE 'train' END AS split
  FROM inner_level
  UNION ALL
  SELECT user_id, movie_id, rating, rated_at, title, genres, 'validation'
  FROM outer_level WHERE held_out
),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test'),
dev_rows AS (SELECT * FROM split WHERE split IN ('train', 'test'))"""
)

PLAIN_MODEL_CTE = r"""
mu AS (SELECT AVG(rating) AS mu, COUNT(*) AS n FROM train),
item_fx AS (
  SELECT movie_id, COUNT(*) AS n, AVG(rating - mu) AS b_i FROM train, mu GROUP BY movie_id
),
user_fx AS (
  SELECT user_id, COUNT(*) AS n, AVG(rating - mu - b_i) AS b_u
  FROM train JOIN item_fx USING (movie_id), mu GROUP BY user_id
),
genre_fx AS (
  SELECT t.genres, COUNT(*) AS n, AVG(rating - mu - b_i - b_u) AS b_g
  FROM train t JOIN item_fx USING (movie_id) JOIN user_fx USING (user_id), mu
  GROUP BY t.genres
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_BASE = _with(CATALOG_PARSE_CTE, CURRENT_CTE, ENRICHED_CTE)
_SPLIT = _with(CATALOG_PARSE_CTE, CURRENT_CTE, ENRICHED_CTE, SPLIT_CTE)
_MODEL = _with(CATALOG_PARSE_CTE, CURRENT_CTE, ENRICHED_CTE, SPLIT_CTE, PLAIN_MODEL_CTE)

# -- ingest ----------------------------------------------------------------------------

LOAD_MOVIE_CATALOG_SQL = _with(CATALOG_PARSE_CTE) + " SELECT movie_id, title, genres FROM catalog"

CATALOG_REJECTS_SQL = _with(CATALOG_PARSE_CTE) + r"""
SELECT line_no, line,
       CASE WHEN text = '' THEN 'empty' ELSE 'movie_id' END AS reason
FROM catalog_parsed
WHERE text = '' OR NOT regexp_full_match(id_text, '[0-9]+')
   OR TRY_CAST(id_text AS BIGINT) IS NULL"""

CATALOG_CONFLICTS_SQL = _with(CATALOG_PARSE_CTE) + r"""
SELECT movie_id, COUNT(*) AS n_lines, COUNT(DISTINCT (title, genres)) AS n_versions,
       arg_max(title, line_no) AS kept_title, arg_max(genres, line_no) AS kept_genres
FROM catalog_valid GROUP BY movie_id HAVING COUNT(DISTINCT (title, genres)) >= 2"""

CLEAN_RATINGS_SQL = _with(CURRENT_CTE) + " SELECT * FROM current_ratings"

ENRICH_RATINGS_SQL = _BASE + " SELECT * FROM enriched"

ORPHAN_RATINGS_SQL = _BASE + r"""
SELECT r.* FROM current_ratings r ANTI JOIN catalog c USING (movie_id)"""

RATING_LINE_CTE = r"""
line_text AS (
  SELECT line_no, line, regexp_replace(line, '^ +|[ \r]+$', '', 'g') AS text FROM rating_lines
),
line_fields AS (
  SELECT line_no, line, text, string_split(text, '::') AS parts FROM line_text
),
line_parsed AS (
  SELECT line_no, line, text, len(parts) AS n_fields,
         trim(parts[1], ' ') AS u, trim(parts[2], ' ') AS m,
         trim(parts[3], ' ') AS r, trim(parts[4], ' ') AS e
  FROM line_fields
),
line_checked AS (
  SELECT *,
    CASE WHEN text = '' THEN 'empty'
         WHEN n_fields <> 4 THEN 'field_count'
         WHEN NOT (regexp_full_match(u, '-?[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL) THEN 'user_id'
         WHEN NOT (regexp_full_match(m, '-?[0-9]+') AND TRY_CAST(m AS BIGINT) IS NOT NULL) THEN 'movie_id'
         WHEN NOT regexp_full_match(r, '-?[0-9]+(\.[0-9]+)?') THEN 'rating'
         WHEN NOT (regexp_full_match(e, '-?[0-9]+') AND TRY_CAST(e AS BIGINT) IS NOT NULL) THEN 'epoch_seconds'
    END AS reason
  FROM line_parsed
),
delivered AS (
  SELECT line_no, CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id,
         CAST(r AS DOUBLE) AS rating, CAST(e AS BIGINT) AS epoch_seconds
  FROM line_checked WHERE reason IS NULL
)"""

LOAD_RATING_LINES_SQL = _with(RATING_LINE_CTE) + " SELECT * FROM delivered"

QUARANTINE_RATING_LINES_SQL = _with(RATING_LINE_CTE) + r"""
SELECT line_no, line, reason FROM line_checked WHERE reason IS NOT NULL"""

UPSERT_RATING_DROP_SQL = _with(CURRENT_CTE, RATING_LINE_CTE) + r"""
SELECT user_id, movie_id, rating, epoch_seconds,
       CASE WHEN stored = 1 THEN 'stored' ELSE 'delivery' END AS source
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY epoch_seconds DESC, rating DESC, stored DESC) AS rn
  FROM (SELECT user_id, movie_id, rating, epoch_seconds, 1 AS stored FROM current_ratings
        UNION ALL
        SELECT user_id, movie_id, rating, epoch_seconds, 0 FROM delivered)
) WHERE rn = 1"""

# -- split -----------------------------------------------------------------------------

RATING_QUARTILES_SQL = _BASE + r"""
SELECT CAST(MIN(rating) AS DOUBLE) AS q0, quantile_cont(rating, 0.25) AS q1,
       quantile_cont(rating, 0.5) AS q2, quantile_cont(rating, 0.75) AS q3,
       CAST(MAX(rating) AS DOUBLE) AS q4
FROM enriched"""

STRATIFIED_HOLDOUT_SQL = _SPLIT + r"""
SELECT user_id, movie_id, stratum, drawn AS is_holdout FROM outer_level"""

REPAIR_COLD_START_SQL = _SPLIT + r"""
SELECT user_id, movie_id, held_out AS is_holdout, moved FROM outer_level"""

THREE_WAY_SPLIT_SQL = _SPLIT + " SELECT * FROM split"

SPLIT_SUMMARY_SQL = _SPLIT + r"""
SELECT split, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users,
       COUNT(DISTINCT movie_id) AS n_movies, AVG(rating) AS mean_rating
FROM split GROUP BY split"""

SPLIT_STRATUM_COUNTS_SQL = _SPLIT + r"""
SELECT level, stratum, n, drawn, moved, drawn - moved AS kept FROM (
  SELECT 'outer' AS level, stratum, COUNT(*) AS n, COUNT(*) FILTER (WHERE drawn) AS drawn,
         COUNT(*) FILTER (WHERE moved) AS moved
  FROM outer_level GROUP BY stratum
  UNION ALL
  SELECT 'inner', stratum, COUNT(*), COUNT(*) FILTER (WHERE drawn), COUNT(*) FILTER (WHERE moved)
  FROM inner_level GROUP BY stratum)"""

HOLDOUT_REJECTED_ROWS_SQL = _SPLIT + r"""
SELECT 'outer' AS level, user_id, movie_id, rating, reason FROM outer_level WHERE moved
UNION ALL
SELECT 'inner', user_id, movie_id, rating, reason FROM inner_level WHERE moved"""

# -- profiling -------------------------------------------------------------------------

TOP_GENRES_SQL = _SPLIT + r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, genres ASC NULLS LAST) AS INT) AS position, genres, n
FROM (SELECT genres, COUNT(*) AS n FROM dev_rows GROUP BY genres)
ORDER BY n DESC, genres ASC NULLS LAST LIMIT 10"""

RATINGS_PER_YEAR_SQL = _SPLIT + r"""
SELECT CAST(year(rated_at) AS INT) AS year, COUNT(*) AS n FROM dev_rows GROUP BY 1"""

RATING_DISTRIBUTION_SQL = _SPLIT + " SELECT rating, COUNT(*) AS n FROM dev_rows GROUP BY rating"

MOVIE_RATING_STATS_SQL = _BASE + r"""
SELECT movie_id, any_value(title) AS title, any_value(genres) AS genres, COUNT(*) AS n,
       AVG(rating) AS mean_rating, MIN(rated_at) AS first_rated, MAX(rated_at) AS last_rated
FROM enriched GROUP BY movie_id"""

MOST_RATED_MOVIES_SQL = _BASE + r"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INT) AS position,
       movie_id, title, n, mean_rating
FROM (SELECT movie_id, any_value(title) AS title, COUNT(*) AS n, AVG(rating) AS mean_rating
      FROM enriched GROUP BY movie_id)
ORDER BY n DESC, movie_id LIMIT 10"""

GENRE_RATING_STATS_SQL = _BASE + r"""
SELECT genres, COUNT(*) AS n, COUNT(DISTINCT movie_id) AS n_movies, AVG(rating) AS mean_rating
FROM enriched GROUP BY genres"""

USER_RATING_STATS_SQL = _with(CURRENT_CTE) + r"""
SELECT user_id, COUNT(*) AS n, AVG(rating) AS mean_rating, MIN(epoch_seconds) AS first_epoch,
       MAX(epoch_seconds) AS last_epoch, COUNT(*) FILTER (WHERE rating <> floor(rating)) AS n_half_stars
FROM current_ratings GROUP BY user_id"""

HALF_STAR_SHARE_PER_YEAR_SQL = _with(CURRENT_CTE) + r"""
SELECT CAST(year(make_timestamp(epoch_seconds * 1000000)) AS INT) AS year, COUNT(*) AS n,
       COUNT(*) FILTER (WHERE rating <> floor(rating)) AS n_half_stars,
       COUNT(*) FILTER (WHERE rating <> floor(rating)) / COUNT(*) AS half_star_share
FROM current_ratings GROUP BY 1"""

# -- bias models -----------------------------------------------------------------------

GLOBAL_MEAN_SQL = _MODEL + " SELECT mu, n FROM mu"

ITEM_EFFECTS_SQL = _MODEL + " SELECT movie_id, n, b_i FROM item_fx"

USER_EFFECTS_SQL = _MODEL + " SELECT user_id, n, b_u FROM user_fx"

GENRE_EFFECTS_SQL = _MODEL + " SELECT genres, n, b_g FROM genre_fx"

# Equal-width bins of the user effects: width (max - min) / 29, bin k centred on k * width
# and closed on the right; every bin from the lowest to the highest occupied one.
USER_EFFECT_HISTOGRAM_SQL = _MODEL + r"""
, v AS (SELECT CAST(b_u AS DOUBLE) AS x FROM user_fx WHERE b_u IS NOT NULL),
st AS (SELECT min(x) AS lo, max(x) AS hi, COUNT(*) AS cnt, (max(x) - min(x)) / 29 AS width
       FROM v HAVING COUNT(*) > 0),
b AS (SELECT CAST(ceil(x / width - 0.5 - 1e-8) AS BIGINT) AS bin FROM v, st WHERE width > 0),
frame AS (
  SELECT unnest(range(CAST(ceil(lo / width - 0.5 - 1e-8) AS BIGINT),
                      CAST(ceil(hi / width - 0.5 - 1e-8) AS BIGINT) + 1)) AS bin, width
  FROM st WHERE width > 0)
SELECT f.bin, (f.bin - 0.5) * f.width AS lower, (f.bin + 0.5) * f.width AS upper,
       COUNT(b.bin) AS n
FROM frame f LEFT JOIN b USING (bin) GROUP BY f.bin, f.width
UNION ALL
SELECT 0, lo, lo, cnt FROM st WHERE width = 0"""

PREDICT_MEAN_SQL = _MODEL + r"""
SELECT user_id, movie_id, rating, mu AS prediction FROM test, mu"""

PREDICT_ITEM_USER_SQL = _MODEL + r"""
SELECT t.user_id, t.movie_id, t.rating, mu + b_i + b_u AS prediction
FROM test t LEFT JOIN item_fx USING (movie_id) LEFT JOIN user_fx USING (user_id), mu"""

PREDICT_ITEM_USER_GENRE_SQL = _MODEL + r"""
SELECT t.user_id, t.movie_id, t.rating, mu + b_i + b_u + g.b_g AS prediction
FROM test t LEFT JOIN item_fx USING (movie_id) LEFT JOIN user_fx USING (user_id)
LEFT JOIN genre_fx g ON t.genres IS NOT DISTINCT FROM g.genres, mu"""

RMSE_METRIC_SQL = _MODEL + r"""
SELECT COUNT(*) AS n, COUNT(p) AS n_scored,
       CASE WHEN COUNT(p) = COUNT(*) AND COUNT(*) > 0 THEN sqrt(AVG((p - rating) ^ 2)) END AS rmse
FROM (SELECT t.rating, mu + b_i + b_u AS p
      FROM test t LEFT JOIN item_fx USING (movie_id) LEFT JOIN user_fx USING (user_id), mu)"""

LAMBDA_CURVE_ITEM_USER_SQL = _MODEL + r"""
, grid AS (SELECT CAST(i AS DOUBLE) / 4 AS lam FROM range(41) t(i)),
item_s AS (SELECT movie_id, COUNT(*) AS n_i, SUM(rating - mu) AS s_i FROM train, mu GROUP BY movie_id),
user_s AS (
  SELECT lam, user_id, SUM(rating - mu - s_i / (n_i + lam)) / (COUNT(*) + lam) AS b_u
  FROM train JOIN item_s USING (movie_id), mu, grid GROUP BY lam, user_id
)
SELECT g.lam AS "lambda",
       CASE WHEN COUNT(p) = COUNT(*) THEN sqrt(AVG((p - rating) ^ 2)) END AS rmse
FROM (SELECT grid.lam, t.rating, mu + i.s_i / (i.n_i + grid.lam) + u.b_u AS p
      FROM test t CROSS JOIN grid
      LEFT JOIN item_s i ON t.movie_id = i.movie_id
      LEFT JOIN user_s u ON t.user_id = u.user_id AND u.lam = grid.lam, mu) g
GROUP BY g.lam"""

ORACLE_SQL: dict[str, str] = {
    "load_movie_catalog": LOAD_MOVIE_CATALOG_SQL,
    "catalog_rejects": CATALOG_REJECTS_SQL,
    "catalog_conflicts": CATALOG_CONFLICTS_SQL,
    "clean_ratings": CLEAN_RATINGS_SQL,
    "enrich_ratings": ENRICH_RATINGS_SQL,
    "orphan_ratings": ORPHAN_RATINGS_SQL,
    "load_rating_lines": LOAD_RATING_LINES_SQL,
    "quarantine_rating_lines": QUARANTINE_RATING_LINES_SQL,
    "upsert_rating_drop": UPSERT_RATING_DROP_SQL,
    "top_genres": TOP_GENRES_SQL,
    "ratings_per_year": RATINGS_PER_YEAR_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "movie_rating_stats": MOVIE_RATING_STATS_SQL,
    "most_rated_movies": MOST_RATED_MOVIES_SQL,
    "genre_rating_stats": GENRE_RATING_STATS_SQL,
    "user_rating_stats": USER_RATING_STATS_SQL,
    "half_star_share_per_year": HALF_STAR_SHARE_PER_YEAR_SQL,
    "global_mean": GLOBAL_MEAN_SQL,
    "item_effects": ITEM_EFFECTS_SQL,
    "user_effects": USER_EFFECTS_SQL,
    "genre_effects": GENRE_EFFECTS_SQL,
    "user_effect_histogram": USER_EFFECT_HISTOGRAM_SQL,
    "predict_mean": PREDICT_MEAN_SQL,
    "predict_item_user": PREDICT_ITEM_USER_SQL,
    "predict_item_user_genre": PREDICT_ITEM_USER_GENRE_SQL,
    "rmse_metric": RMSE_METRIC_SQL,
    "lambda_curve_item_user": LAMBDA_CURVE_ITEM_USER_SQL,
}
