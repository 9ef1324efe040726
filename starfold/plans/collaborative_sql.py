"""Reference SQL queries for the collaborative-filtering jobs, using brute-force all-pairs comparison."""

from starfold.plans.inputs_sql import RATING_SPLIT, VALID_RATINGS


def similarity_ctes(ratings_table: str, entity_col: str, context_col: str) -> str:
    """Build the ``cells`` and ``similarities`` CTEs. The latter has every co-rated pair in both orders."""
    return f"""
cells AS (
    SELECT {entity_col} AS entity, {context_col} AS context, floor(avg(rating) + 0.5) AS stars FROM {ratings_table} GROUP BY ALL
),
products AS (
    SELECT a.entity AS a, b.entity AS b, a.stars AS x, b.stars AS y
    FROM cells a JOIN cells b ON a.context = b.context AND a.entity <> b.entity
),
similarities AS (
    SELECT a, b, count(*) AS n, round(sum(x * y) / sqrt(sum(x * x) * sum(y * y)), 9) AS cosine,
           round(coalesce((n * sum(x * y) - sum(x) * sum(y))
                          / nullif(sqrt((n * sum(x * x) - sum(x) ** 2) * (n * sum(y * y) - sum(y) ** 2)), 0), 0), 9)
               AS pearson
    FROM products GROUP BY a, b
)"""


def knn_predictions_sql(
    entity_col: str, context_col: str, split_ctes: str = RATING_SPLIT
) -> str:
    """Build a k-NN query that predicts ratings for the user-movie pairs in ``test`` from the ratings in ``train``."""
    return f"""
WITH {split_ctes}, {similarity_ctes("train", entity_col, context_col)},
asked AS (SELECT DISTINCT user_id, movie_id FROM test),
neighbours AS (
    SELECT user_id, movie_id, stars, pearson
    FROM asked JOIN cells ON context = {context_col} JOIN similarities ON a = {entity_col} AND b = entity
    WHERE pearson > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY pearson DESC, b) <= 20
)
SELECT user_id, movie_id, count(stars)::INT AS neighbour_count,
       coalesce(sum(pearson * stars) / sum(pearson), (SELECT avg(rating) FROM train)) AS prediction
FROM asked LEFT JOIN neighbours USING (user_id, movie_id)
GROUP BY user_id, movie_id
"""


def _bias_iteration_ctes(number: int) -> str:
    return f"""
movies_{number} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n, sum(centred - bias) / (count(*) + 10) AS bias
    FROM centred_ratings JOIN users_{number - 1} USING (user_id) GROUP BY movie_id
),
users_{number} AS MATERIALIZED (
    SELECT user_id, count(*) AS n, sum(centred - bias) / (count(*) + 10) AS bias
    FROM centred_ratings JOIN movies_{number} USING (movie_id) GROUP BY user_id
)"""


MOVIE_SIMILARITIES = f"""
WITH {VALID_RATINGS}, {similarity_ctes("usable", "movie_id", "user_id")}
SELECT a AS movie_a, b AS movie_b, n AS common_users, cosine, pearson FROM similarities WHERE a < b AND n >= 2
"""

USER_SIMILARITIES = f"""
WITH {VALID_RATINGS}, {similarity_ctes("usable", "user_id", "movie_id")}
SELECT a AS user_a, b AS user_b, n AS common_movies, cosine, pearson FROM similarities WHERE a < b AND n >= 2
"""

MOST_SIMILAR_USERS = f"""
WITH {VALID_RATINGS}, {similarity_ctes("usable", "user_id", "movie_id")}
SELECT a AS user_id, b AS neighbour_id,
       (row_number() OVER (PARTITION BY a ORDER BY pearson DESC, n DESC, b))::INT AS place, n AS common_movies, pearson
FROM similarities WHERE n >= 5 AND pearson > 0
QUALIFY place <= 20
"""

ITEM_KNN_PREDICTIONS = knn_predictions_sql("movie_id", "user_id")

USER_KNN_PREDICTIONS = knn_predictions_sql("user_id", "movie_id")

RATING_BIASES = f"""
WITH {RATING_SPLIT},
centred_ratings AS MATERIALIZED (SELECT user_id, movie_id, rating - avg(rating) OVER () AS centred FROM train),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM train),
{",".join(map(_bias_iteration_ctes, range(1, 11)))}
SELECT 'user' AS kind, user_id AS entity_id, n AS rating_count, bias FROM users_10
UNION ALL
SELECT 'movie', movie_id, n, bias FROM movies_10
"""
