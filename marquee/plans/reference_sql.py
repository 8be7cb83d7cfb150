"""The jobs restated as DuckDB SQL over the input tables, for checking results.

Each constant is one statement over views named after the input tables
(``rating_log``, ``movie_catalog``, ...). They share the staging steps below,
written independently of the DataFrame code: clean ratings, parsed titles,
features, both stratified draws and their repairs. Queries whose answer SQL
cannot state (sketch estimates, smoothing, archives, streams) have none.
"""

from __future__ import annotations

# Unicode white space at either end of a title (the White_Space property).
_EDGE = r"[\s\x{0B}\x{85}\p{Z}]"
_TITLE_RE = r"^(.*) \(([0-9 \-]*)\)$"

CLEAN_CTE = """
clean AS (
    SELECT DISTINCT userId, movieId, rating, "timestamp"
    FROM rating_log
    WHERE rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) AND "timestamp" IS NOT NULL
)"""

PARSED_CTE = f"""
stripped AS (
    SELECT movieId, genres,
           regexp_replace(title, '^{_EDGE}+|{_EDGE}+$', '', 'g') AS t
    FROM movie_catalog
),
matched AS (
    SELECT movieId, genres, t,
           regexp_matches(t, '{_TITLE_RE}') AS m,
           regexp_extract(t, '{_TITLE_RE}', 1) AS g1,
           regexp_extract(t, '{_TITLE_RE}', 2) AS g2
    FROM stripped
),
parsed AS (
    SELECT movieId,
           CASE WHEN m THEN g1 ELSE t END AS title,
           CASE WHEN m THEN TRY_CAST(trim(CASE WHEN length(g2) > 4 THEN split_part(g2, '-', 1) ELSE g2 END) AS INTEGER) END AS year,
           genres
    FROM matched
)"""

FEATURES_CTE = """
feat0 AS (
    SELECT c.userId, c.movieId, c.rating, c."timestamp", p.title, p.year, p.genres,
           CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(c."timestamp" / 86400) AS INTEGER)) AS DATE) AS lo
    FROM clean c LEFT JOIN parsed p ON c.movieId = p.movieId
),
feat AS (
    SELECT userId, movieId, rating, "timestamp", title, year, genres,
           CASE WHEN (CAST(lo + INTERVAL 1 MONTH AS DATE) - DATE '1970-01-01') * 86400 - "timestamp"
                     <= "timestamp" - (lo - DATE '1970-01-01') * 86400
                THEN CAST(lo + INTERVAL 1 MONTH AS DATE) ELSE lo END AS review_date
    FROM feat0
)"""


def _draw(name: str, source: str, p: float, salt: str) -> str:
    """CTEs ``<name>_drawn`` (rows + stratum + picked) over ``source``."""
    return f"""
{name}_q AS (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b FROM {source}
),
{name}_s AS (
    SELECT s.*,
           CAST(len(list_filter(list_slice(q.b, 2, len(q.b) - 1), lambda x: x < s.rating)) AS INTEGER) AS stratum,
           md5('{salt}:' || CAST(s.userId AS VARCHAR) || ':' || CAST(s.movieId AS VARCHAR) || ':' || CAST(s."timestamp" AS VARCHAR)) AS h
    FROM {source} s, {name}_q q
),
{name}_drawn AS (
    SELECT * EXCLUDE (h),
           row_number() OVER (PARTITION BY stratum ORDER BY h, rating)
               <= ceil(CAST({p!r} AS DOUBLE) * count(*) OVER (PARTITION BY stratum)) AS picked
    FROM {name}_s
)"""


def _repair(name: str, fit: str, held: str) -> str:
    """CTE ``<name>_split``: drawn rows with split, candidate and new_* flags."""
    flags = []
    for key, flag in [
        ("movieId", "new_movie"),
        ("userId", "new_user"),
        ("year", "new_year"),
        ("genres", "new_genres"),
        ("review_date", "new_month"),
    ]:
        flags.append(
            f"NOT EXISTS (SELECT 1 FROM {name}_base b WHERE b.{key} IS NOT DISTINCT FROM c.{key}) AS {flag}"
        )
    flag_sql = ",\n           ".join(flags)
    return f"""
{name}_base AS (SELECT * FROM {name}_drawn WHERE NOT picked),
{name}_cand AS (
    SELECT c.*,
           {flag_sql}
    FROM {name}_drawn c WHERE c.picked
),
{name}_split AS (
    SELECT * EXCLUDE (picked, new_movie, new_user, new_year, new_genres, new_month),
           CASE WHEN new_movie OR new_user OR new_year OR new_genres OR new_month THEN '{fit}' ELSE '{held}' END AS split,
           TRUE AS candidate, new_movie, new_user, new_year, new_genres, new_month
    FROM {name}_cand
    UNION ALL
    SELECT * EXCLUDE (picked), '{fit}' AS split, FALSE AS candidate,
           NULL::BOOLEAN, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BOOLEAN, NULL::BOOLEAN
    FROM {name}_base
)"""


SPLITS_CTE = (
    _draw("outer", "feat", 0.1, "outer")
    + ","
    + _repair("outer", "dev", "validation")
    + """,
dev AS (SELECT userId, movieId, rating, "timestamp", title, year, genres, review_date FROM outer_split WHERE split = 'dev'),
validation AS (SELECT userId, movieId, rating, "timestamp", title, year, genres, review_date FROM outer_split WHERE split = 'validation'),"""
    + _draw("inner", "dev", 0.2, "inner")
    + ","
    + _repair("inner", "train", "test")
    + """,
train AS (SELECT userId, movieId, rating, "timestamp", title, year, genres, review_date FROM inner_split WHERE split = 'train'),
test AS (SELECT userId, movieId, rating, "timestamp", title, year, genres, review_date FROM inner_split WHERE split = 'test')"""
)

BASE = "WITH " + CLEAN_CTE + "," + PARSED_CTE + "," + FEATURES_CTE
WITH_SPLITS = BASE + "," + SPLITS_CTE

# Unregularised effects on train, each on the residual of the earlier ones.
STEPWISE_CTE = """,
mu AS (SELECT avg(rating) AS mu FROM train),
b_i AS (SELECT movieId, count(*) AS n, avg(rating - mu) AS b_i FROM train, mu GROUP BY movieId),
b_u AS (SELECT t.userId, count(*) AS n, avg(t.rating - mu - b_i.b_i) AS b_u
        FROM train t CROSS JOIN mu JOIN b_i ON t.movieId = b_i.movieId GROUP BY t.userId),
b_g AS (SELECT t.genres, count(*) AS n, avg(t.rating - mu - b_i.b_i - b_u.b_u) AS b_g
        FROM train t CROSS JOIN mu JOIN b_i ON t.movieId = b_i.movieId JOIN b_u ON t.userId = b_u.userId GROUP BY t.genres),
b_y AS (SELECT t.year, count(*) AS n, avg(t.rating - mu - b_i.b_i - b_u.b_u - b_g.b_g) AS b_y
        FROM train t CROSS JOIN mu JOIN b_i ON t.movieId = b_i.movieId JOIN b_u ON t.userId = b_u.userId
        JOIN b_g ON t.genres IS NOT DISTINCT FROM b_g.genres GROUP BY t.year),
b_r AS (SELECT t.review_date, count(*) AS n, avg(t.rating - mu - b_i.b_i - b_u.b_u - b_g.b_g - b_y.b_y) AS b_r
        FROM train t CROSS JOIN mu JOIN b_i ON t.movieId = b_i.movieId JOIN b_u ON t.userId = b_u.userId
        JOIN b_g ON t.genres IS NOT DISTINCT FROM b_g.genres JOIN b_y ON t.year IS NOT DISTINCT FROM b_y.year
        GROUP BY t.review_date)"""

_SCORED_TEST = """
scored AS (
    SELECT t.rating, mu.mu AS p0, mu.mu + b_i.b_i AS p1, mu.mu + b_i.b_i + b_u.b_u AS p2,
           mu.mu + b_i.b_i + b_u.b_u + b_g.b_g AS p3, mu.mu + b_i.b_i + b_u.b_u + b_g.b_g + b_y.b_y AS p4,
           mu.mu + b_i.b_i + b_u.b_u + b_g.b_g + b_y.b_y + b_r.b_r AS p5
    FROM test t CROSS JOIN mu
    LEFT JOIN b_i ON t.movieId = b_i.movieId LEFT JOIN b_u ON t.userId = b_u.userId
    LEFT JOIN b_g ON t.genres IS NOT DISTINCT FROM b_g.genres LEFT JOIN b_y ON t.year IS NOT DISTINCT FROM b_y.year
    LEFT JOIN b_r ON t.review_date = b_r.review_date
)"""


def _rmse(p: str) -> str:
    return f"CASE WHEN count(*) FILTER (WHERE {p} IS NULL) = 0 THEN sqrt(avg(({p} - rating) * ({p} - rating))) END"


# The tuning grid and the sweep, long form: one fit per lambda, with the
# month residual leaving out the year effect as in the original analysis.
SWEEP_CTE = """,
mu AS (SELECT avg(rating) AS mu FROM train),
lams AS (SELECT CAST(30 + i AS DOUBLE) / 10 AS lam FROM range(31) r(i)),
s_i AS (SELECT l.lam, t.movieId, sum(t.rating - mu) / (count(*) + l.lam) AS b_i
        FROM train t CROSS JOIN mu CROSS JOIN lams l GROUP BY l.lam, t.movieId),
s_u AS (SELECT i.lam, t.userId, sum(t.rating - mu - i.b_i) / (count(*) + i.lam) AS b_u
        FROM train t CROSS JOIN mu JOIN s_i i ON t.movieId = i.movieId GROUP BY i.lam, t.userId),
s_g AS (SELECT i.lam, t.genres, sum(t.rating - mu - i.b_i - u.b_u) / (count(*) + i.lam) AS b_g
        FROM train t CROSS JOIN mu JOIN s_i i ON t.movieId = i.movieId
        JOIN s_u u ON t.userId = u.userId AND u.lam = i.lam GROUP BY i.lam, t.genres),
s_y AS (SELECT i.lam, t.year, sum(t.rating - mu - i.b_i - u.b_u - g.b_g) / (count(*) + i.lam) AS b_y
        FROM train t CROSS JOIN mu JOIN s_i i ON t.movieId = i.movieId
        JOIN s_u u ON t.userId = u.userId AND u.lam = i.lam
        JOIN s_g g ON t.genres IS NOT DISTINCT FROM g.genres AND g.lam = i.lam GROUP BY i.lam, t.year),
s_r AS (SELECT i.lam, t.review_date, sum(t.rating - mu - i.b_i - u.b_u - g.b_g) / (count(*) + i.lam) AS b_r
        FROM train t CROSS JOIN mu JOIN s_i i ON t.movieId = i.movieId
        JOIN s_u u ON t.userId = u.userId AND u.lam = i.lam
        JOIN s_g g ON t.genres IS NOT DISTINCT FROM g.genres AND g.lam = i.lam
        GROUP BY i.lam, t.review_date),
curve AS (
    SELECT l.lam,
           CASE WHEN count(*) FILTER (WHERE i.b_i IS NULL OR u.b_u IS NULL OR g.b_g IS NULL OR y.b_y IS NULL OR r.b_r IS NULL) = 0
                THEN sqrt(avg((mu + i.b_i + u.b_u + g.b_g + y.b_y + r.b_r - t.rating) * (mu + i.b_i + u.b_u + g.b_g + y.b_y + r.b_r - t.rating))) END AS rmse
    FROM test t CROSS JOIN mu CROSS JOIN lams l
    LEFT JOIN s_i i ON t.movieId = i.movieId AND i.lam = l.lam
    LEFT JOIN s_u u ON t.userId = u.userId AND u.lam = l.lam
    LEFT JOIN s_g g ON t.genres IS NOT DISTINCT FROM g.genres AND g.lam = l.lam
    LEFT JOIN s_y y ON t.year IS NOT DISTINCT FROM y.year AND y.lam = l.lam
    LEFT JOIN s_r r ON t.review_date = r.review_date AND r.lam = l.lam
    GROUP BY l.lam
)"""

CLEAN_RATINGS_SQL = BASE + " SELECT * FROM clean"
PARSE_TITLES_SQL = "WITH " + PARSED_CTE + " SELECT movieId, title, year, genres FROM parsed"
PREPARE_FEATURES_SQL = BASE + " SELECT * FROM feat"
STRATIFIED_SAMPLE_SQL = (
    BASE + "," + _draw("outer", "feat", 0.1, "outer")
    + ' SELECT userId, movieId, "timestamp", rating, stratum, picked FROM outer_drawn'
)
HOLDOUT_SPLIT_SQL = (
    WITH_SPLITS + ' SELECT userId, movieId, rating, "timestamp", title, year, genres, review_date, split FROM outer_split'
)
TRAIN_TEST_SPLIT_SQL = (
    WITH_SPLITS + ' SELECT userId, movieId, rating, "timestamp", title, year, genres, review_date, split FROM inner_split'
)
RETURNED_HOLDOUT_ROWS_SQL = WITH_SPLITS + """
SELECT userId, movieId, "timestamp", rating, new_movie, new_user, new_year, new_genres, new_month
FROM outer_split WHERE candidate AND split = 'dev'"""
DATASET_SUMMARY_SQL = WITH_SPLITS + """
SELECT count(DISTINCT userId) + max(CASE WHEN userId IS NULL THEN 1 ELSE 0 END) AS n_users,
       count(DISTINCT movieId) + max(CASE WHEN movieId IS NULL THEN 1 ELSE 0 END) AS n_movies,
       count(*) AS n_ratings,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genres
FROM dev"""
RATING_SPARSITY_SQL = WITH_SPLITS + """,
s AS (SELECT count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies, count(*) AS n_ratings FROM dev)
SELECT n_users, n_movies, CAST(n_users AS BIGINT) * n_movies AS cells, n_ratings,
       CAST(n_ratings AS DOUBLE) / (CAST(n_users AS DOUBLE) * n_movies) AS density FROM s"""
GLOBAL_MEAN_RATING_SQL = WITH_SPLITS + " SELECT count(*) AS n, avg(rating) AS mean_rating FROM dev"
RATINGS_PER_MOVIE_SQL = WITH_SPLITS + " SELECT movieId, count(*) AS n FROM dev GROUP BY movieId"
RATINGS_PER_YEAR_SQL = WITH_SPLITS + " SELECT year, count(*) AS n FROM dev GROUP BY year"
MOVIE_MEAN_RATING_SQL = WITH_SPLITS + " SELECT movieId, count(*) AS n, avg(rating) AS average_rating FROM dev GROUP BY movieId"
USER_MEAN_RATING_SQL = WITH_SPLITS + " SELECT userId, count(*) AS n, avg(rating) AS average_rating FROM dev GROUP BY userId"
YEARLY_MEAN_RATING_SQL = WITH_SPLITS + " SELECT year, count(*) AS n, avg(rating) AS avg_rating FROM dev GROUP BY year"
MONTHLY_MEAN_RATING_SQL = (
    WITH_SPLITS + " SELECT review_date, count(*) AS n, avg(rating) AS avg_rating FROM dev GROUP BY review_date"
)
GENRE_INTERVAL_SQL = WITH_SPLITS + """,
g AS (SELECT genres, count(*) AS n, avg(rating) AS avg,
             CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS se
      FROM dev GROUP BY genres
      HAVING count(*) >= (SELECT least(100000, ceil(CAST(0.011 AS DOUBLE) * count(*))) FROM dev))
SELECT genres, n, avg, se, avg - 2 * se AS lower, avg + 2 * se AS upper,
       CAST(row_number() OVER (ORDER BY avg ASC, genres ASC NULLS LAST) AS INTEGER) AS rank
FROM g"""
TOP_MOST_RATED_SQL = WITH_SPLITS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, title ASC NULLS LAST) AS INTEGER) AS rank, title, count(*) AS count
FROM dev GROUP BY title ORDER BY rank LIMIT 10"""
TOP_HIGHEST_RATED_SQL = WITH_SPLITS + """,
g AS (SELECT title, count(*) AS n, avg(rating) AS average_rating FROM dev GROUP BY title
      HAVING count(*) >= (SELECT least(1000, ceil(CAST(0.002 AS DOUBLE) * count(*))) FROM dev))
SELECT CAST(row_number() OVER (ORDER BY average_rating DESC, title ASC NULLS LAST) AS INTEGER) AS rank, title, n, average_rating
FROM g ORDER BY rank LIMIT 10"""
POPULAR_TITLE_ROWS_SQL = WITH_SPLITS + """,
g AS (SELECT title, count(*) AS title_n FROM dev GROUP BY title
      HAVING count(*) >= (SELECT least(1000, ceil(CAST(0.002 AS DOUBLE) * count(*))) FROM dev))
SELECT d.userId, d.movieId, d."timestamp", d.rating, d.title, g.title_n
FROM dev d JOIN g ON d.title IS NOT DISTINCT FROM g.title"""
TITLE_RATING_STATS_SQL = WITH_SPLITS + """
SELECT title, count(DISTINCT movieId) AS n_movies, count(*) AS n, avg(rating) AS average_rating,
       min(year) AS first_year, max(year) AS last_year
FROM dev GROUP BY title"""
HIST_MOVIE_MEAN_SQL = WITH_SPLITS + """,
m AS (SELECT avg(rating) AS x FROM dev GROUP BY movieId),
b AS (SELECT CAST(ceil(x / 0.1 - 0.5 - 1e-8) AS BIGINT) AS bin FROM m),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
grid AS (SELECT unnest(range((SELECT min(bin) FROM c), (SELECT max(bin) FROM c) + 1)) AS bin)
SELECT grid.bin, (grid.bin - 0.5) * 0.1 AS lo, (grid.bin + 0.5) * 0.1 AS hi, coalesce(c.n, 0) AS n
FROM grid LEFT JOIN c ON grid.bin = c.bin"""
HIST_USER_MEAN_SQL = HIST_MOVIE_MEAN_SQL.replace("GROUP BY movieId", "GROUP BY userId")
NAIVE_MODEL_SQL = WITH_SPLITS + """,
mu AS (SELECT avg(rating) AS mu FROM train)
SELECT mu, count(*) AS n_test, sqrt(avg((mu - rating) * (mu - rating))) AS rmse FROM test, mu GROUP BY mu"""
MOVIE_EFFECT_SQL = WITH_SPLITS + STEPWISE_CTE + " SELECT movieId, n, b_i FROM b_i"
USER_EFFECT_SQL = WITH_SPLITS + STEPWISE_CTE + " SELECT userId, n, b_u FROM b_u"
GENRE_EFFECT_SQL = WITH_SPLITS + STEPWISE_CTE + " SELECT genres, n, b_g FROM b_g"
YEAR_EFFECT_SQL = WITH_SPLITS + STEPWISE_CTE + " SELECT year, n, b_y FROM b_y"
MONTH_EFFECT_SQL = WITH_SPLITS + STEPWISE_CTE + " SELECT review_date, n, b_r FROM b_r"
STEPWISE_SCORES_SQL = (
    WITH_SPLITS + STEPWISE_CTE + "," + _SCORED_TEST + """,
agg AS (SELECT """ + ", ".join(f"{_rmse(f'p{i}')} AS r{i}" for i in range(6)) + """ FROM scored)
SELECT * FROM (VALUES (0, 'naive'), (1, 'movie'), (2, 'user'), (3, 'genre'), (4, 'year'), (5, 'month')) v(step, model),
LATERAL (SELECT CASE v.step WHEN 0 THEN r0 WHEN 1 THEN r1 WHEN 2 THEN r2 WHEN 3 THEN r3 WHEN 4 THEN r4 ELSE r5 END AS rmse FROM agg)"""
)
TUNE_LAMBDA_SQL = WITH_SPLITS + SWEEP_CTE + " SELECT lam, rmse FROM curve"
BEST_LAMBDA_SQL = (
    WITH_SPLITS + SWEEP_CTE + " SELECT lam, rmse FROM curve WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1"
)

# Query name -> reference statement.
BY_QUERY = {
    "clean_ratings": CLEAN_RATINGS_SQL,
    "parse_titles": PARSE_TITLES_SQL,
    "prepare_features": PREPARE_FEATURES_SQL,
    "stratified_sample": STRATIFIED_SAMPLE_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "returned_holdout_rows": RETURNED_HOLDOUT_ROWS_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "rating_sparsity": RATING_SPARSITY_SQL,
    "global_mean_rating": GLOBAL_MEAN_RATING_SQL,
    "ratings_per_movie": RATINGS_PER_MOVIE_SQL,
    "ratings_per_year": RATINGS_PER_YEAR_SQL,
    "movie_mean_rating": MOVIE_MEAN_RATING_SQL,
    "user_mean_rating": USER_MEAN_RATING_SQL,
    "yearly_mean_rating": YEARLY_MEAN_RATING_SQL,
    "monthly_mean_rating": MONTHLY_MEAN_RATING_SQL,
    "genre_interval": GENRE_INTERVAL_SQL,
    "top_most_rated": TOP_MOST_RATED_SQL,
    "top_highest_rated": TOP_HIGHEST_RATED_SQL,
    "popular_title_rows": POPULAR_TITLE_ROWS_SQL,
    "title_rating_stats": TITLE_RATING_STATS_SQL,
    "hist_movie_mean": HIST_MOVIE_MEAN_SQL,
    "hist_user_mean": HIST_USER_MEAN_SQL,
    "naive_model": NAIVE_MODEL_SQL,
    "movie_effect": MOVIE_EFFECT_SQL,
    "user_effect": USER_EFFECT_SQL,
    "genre_effect": GENRE_EFFECT_SQL,
    "year_effect": YEAR_EFFECT_SQL,
    "month_effect": MONTH_EFFECT_SQL,
    "stepwise_scores": STEPWISE_SCORES_SQL,
    "tune_lambda": TUNE_LAMBDA_SQL,
    "best_lambda": BEST_LAMBDA_SQL,
}
