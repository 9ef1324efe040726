"""Reference SQL queries for the baseline jobs."""

from starfold.plans.inputs_sql import RATING_SPLIT, VALID_RATINGS

TOP_RATED_MOVIES = f"""
WITH {VALID_RATINGS},
placed AS (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating,
           (row_number() OVER (ORDER BY avg(rating) DESC, count(*) DESC, movie_id))::INT AS place
    FROM usable GROUP BY movie_id HAVING count(*) > 5
)
SELECT movie_id, place, title, genres, rating_count, mean_rating
FROM placed JOIN movies USING (movie_id) WHERE place <= 10
"""

POPULAR_MOVIES = f"""
WITH {RATING_SPLIT},
placed AS (
    SELECT movie_id, count(*) AS rating_count, (row_number() OVER (ORDER BY count(*) DESC, movie_id))::INT AS place
    FROM train GROUP BY movie_id
)
SELECT movie_id, place, title, genres, rating_count FROM placed JOIN movies USING (movie_id) WHERE place <= 10
"""

DAMPED_MEAN_MOVIES = f"""
WITH {RATING_SPLIT},
damped AS (
    SELECT movie_id, count(*) AS rating_count,
           (sum(rating) + 10 * (SELECT avg(rating) FROM train)) / (count(*) + 10) AS damped_mean
    FROM train GROUP BY movie_id
),
placed AS (
    SELECT *, (row_number() OVER (ORDER BY round(damped_mean, 9) DESC, rating_count DESC, movie_id))::INT AS place
    FROM damped
)
SELECT movie_id, place, title, genres, rating_count, damped_mean
FROM placed JOIN movies USING (movie_id) WHERE place <= 10
"""

POPULARITY_LIST_METRICS = f"""
WITH {RATING_SPLIT},
listed AS ({POPULAR_MOVIES}),
per_user AS (
    SELECT count(DISTINCT movie_id) AS liked, count(DISTINCT place) AS hits
    FROM test LEFT JOIN listed USING (movie_id) WHERE rating >= 4 GROUP BY user_id
)
SELECT (SELECT count(*) FROM listed)::INT AS list_size, count(*) AS user_count,
       avg(hits / 10) AS precision_at_10, avg(hits / liked) AS recall_at_10
FROM per_user
"""

GLOBAL_MEAN_ERROR = f"""
WITH {RATING_SPLIT}
SELECT (SELECT count(*) FROM train) AS train_rows, count(*) AS test_rows, (SELECT avg(rating) FROM train) AS train_mean,
       sqrt(avg((rating - (SELECT avg(rating) FROM train)) ** 2)) AS rmse
FROM test
"""
