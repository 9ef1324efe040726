"""Reference SQL for the hyperparameter tuning jobs."""

from starfold.plans.collaborative_sql import similarity_ctes
from starfold.plans.splitting_sql import RATING_FOLDS


def _fold_errors_sql(fold: int, axis: str, entity_col: str, context_col: str) -> str:
    return f"""(
WITH train AS (SELECT * FROM folded WHERE fold <> {fold}), test AS (SELECT * FROM folded WHERE fold = {fold}),
{similarity_ctes("train", entity_col, context_col)},
candidates AS (
    SELECT user_id, movie_id, b, stars, unnest(['cosine', 'pearson']) AS similarity, unnest([cosine, pearson]) AS weight
    FROM (SELECT DISTINCT user_id, movie_id FROM test)
    JOIN cells ON context = {context_col} JOIN similarities ON a = {entity_col} AND b = entity
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, similarity ORDER BY weight DESC, b) AS place
    FROM candidates WHERE weight > 0
),
estimates AS (
    SELECT user_id, movie_id, k, similarity, sum(weight * stars) / sum(weight) AS estimate
    FROM placed JOIN settings USING (similarity) WHERE place <= k GROUP BY ALL
)
SELECT k, similarity, '{axis}' AS axis,
       sqrt(avg((rating - coalesce(estimate, (SELECT avg(rating) FROM train))) ** 2)) AS rmse
FROM (SELECT * FROM test, settings) LEFT JOIN estimates USING (user_id, movie_id, k, similarity)
GROUP BY k, similarity
)"""


_ALL_FOLD_ERRORS = " UNION ALL ".join(
    _fold_errors_sql(fold, *axis_args)
    for fold in (1, 2, 3)
    for axis_args in (("user", "user_id", "movie_id"), ("item", "movie_id", "user_id"))
)

KNN_GRID = f"""
WITH folded AS MATERIALIZED ({RATING_FOLDS}),
settings AS (SELECT k, unnest(['cosine', 'pearson']) AS similarity FROM (VALUES (20), (40), (60)) AS sizes(k))
SELECT k, similarity, axis, avg(rmse) AS mean_rmse,
       row_number() OVER (PARTITION BY axis ORDER BY round(avg(rmse), 9), k, similarity) = 1 AS is_best
FROM ({_ALL_FOLD_ERRORS})
GROUP BY k, similarity, axis
"""

LEADERBOARD = """
WITH candidates AS (
    SELECT DISTINCT search_id, candidate_no, params.k AS k, params.sim_options.name AS similarity,
           CASE params.sim_options.user_based WHEN true THEN 'User-Based' WHEN false THEN 'Item-Based' END AS kind,
           params.n_factors AS n_factors, params.lr_all AS lr_all, list_avg(fold_rmse) AS mean_rmse,
           list_avg([one FOR one IN fit_seconds IF isfinite(one)]) AS mean_fit_seconds
    FROM tuning_trials
    WHERE len(fold_rmse) > 0 AND len([one FOR one IN fold_rmse IF isfinite(one)]) = len(fold_rmse)
),
placed AS (
    SELECT *, (row_number() OVER (PARTITION BY search_id ORDER BY round(mean_rmse, 9), candidate_no))::INT AS place
    FROM candidates
)
SELECT search_id, candidate_no, place, k, similarity, kind, n_factors, lr_all, mean_rmse, mean_fit_seconds,
       kind IS NOT NULL AND place = min(place) OVER (PARTITION BY search_id, kind) AS best_of_kind
FROM placed
"""
