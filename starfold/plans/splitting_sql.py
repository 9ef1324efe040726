"""Reference SQL for the splitting jobs."""

from starfold.plans.inputs_sql import RATING_SPLIT, VALID_RATINGS

SPLIT_RATINGS = f"WITH {RATING_SPLIT} SELECT * FROM split_ratings"

SPLIT_COVERAGE = f"""
WITH {RATING_SPLIT}
SELECT split, count(user_id) AS row_count, count(DISTINCT user_id) AS user_count,
       100 * count(DISTINCT user_id) / (SELECT nullif(count(DISTINCT user_id), 0) FROM usable) AS user_percent
FROM (VALUES ('train'), ('test')) AS sides(split) LEFT JOIN split_ratings USING (split)
GROUP BY split
"""

RATING_FOLDS = f"""
WITH {VALID_RATINGS}
SELECT *, (1 + 3 * (row_number() OVER shuffled - 1) // count(*) OVER ())::INT AS fold
FROM usable
WINDOW shuffled AS (ORDER BY md5('42:kfold:' || user_id || ':' || movie_id), rating, ts NULLS FIRST)
"""

UTILITY_MATRIX = f"""
WITH {RATING_SPLIT},
cells AS (SELECT user_id, movie_id, avg(rating) AS cell FROM train JOIN movies USING (movie_id) GROUP BY ALL),
filled AS (
    SELECT user_id, list(movie_id ORDER BY movie_id) AS ids, list(cell ORDER BY movie_id) AS means
    FROM cells GROUP BY user_id
)
SELECT user_id, coalesce(ids, []) AS movie_ids, coalesce(means, []) AS cell_values,
       (SELECT count(*) FROM movies) - coalesce(len(ids), 0) AS zero_cells
FROM users LEFT JOIN filled USING (user_id)
"""

POPULAR_UTILITY_MATRIX = f"""
WITH {RATING_SPLIT},
popular AS (SELECT movie_id, count(*) AS n FROM train GROUP BY movie_id ORDER BY n DESC, movie_id LIMIT 10),
cells AS (SELECT user_id, movie_id, avg(rating) AS cell FROM train GROUP BY ALL)
SELECT user_id, list(movie_id ORDER BY n DESC, movie_id) AS movie_ids,
       list(coalesce(cell, 0) ORDER BY n DESC, movie_id) AS cell_values
FROM (SELECT * FROM users, popular) LEFT JOIN cells USING (user_id, movie_id)
GROUP BY user_id
"""
