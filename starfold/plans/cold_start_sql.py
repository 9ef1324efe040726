"""Reference SQL queries for the user profile and segmentation jobs."""

from starfold.functions.demographics import (
    FORM_AGE_BANDS,
    FORM_GENDERS,
    FORM_OCCUPATIONS,
)
from starfold.plans.baselines_sql import POPULAR_MOVIES
from starfold.plans.inputs_sql import ACTIVE_USERS, RATING_SPLIT, case_expression


def _standardize_sql(column: str) -> str:
    return f"({column} - avg({column}) OVER ()) / coalesce(nullif(stddev_pop({column}) OVER (), 0), 1)"


SCALED_PROFILES = f"""
WITH {ACTIVE_USERS},
kept AS (
    SELECT *, (gender = 'M')::INT AS gender_code FROM users
    WHERE gender IN ('F', 'M') AND age IS NOT NULL AND occupation IS NOT NULL
      AND user_id NOT IN (SELECT user_id FROM active_users WHERE age = 1 AND rating_count > 500)
)
SELECT user_id, gender_code, {_standardize_sql("gender_code")} AS gender_z, {_standardize_sql("age")} AS age_z,
       {_standardize_sql("occupation")} AS occupation_z
FROM kept
"""

ONE_HOT_PROFILES = f"""
SELECT user_id, [coalesce(gender = one, false)::INT FOR one IN ['F', 'M']] AS gender_flags,
       [coalesce(occupation = one, false)::INT FOR one IN range(21)] AS occupation_flags,
       {_standardize_sql("age")} AS age_z
FROM users
"""

SIGNUP_CODES = f"""
SELECT DISTINCT signup_id, {case_expression("gender", FORM_GENDERS)} AS gender_code,
       {case_expression("age_band", FORM_AGE_BANDS)} AS age_code, {case_expression("occupation", FORM_OCCUPATIONS)} AS occupation_code
FROM signups
"""

_AGE_SEGMENT_MEANS = """
means AS (
    SELECT age, movie_id, count(*) AS rating_count, avg(rating) AS mean_rating
    FROM train JOIN users USING (user_id) WHERE age IS NOT NULL GROUP BY ALL
)"""

AGE_SEGMENT_LISTS = f"""
WITH {RATING_SPLIT}, {_AGE_SEGMENT_MEANS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY age ORDER BY mean_rating DESC, rating_count DESC, movie_id) AS place
    FROM means WHERE rating_count > 5
)
SELECT age AS segment, place::INT AS place, movie_id, title, genres, rating_count, mean_rating
FROM placed JOIN movies USING (movie_id) WHERE place <= 10
"""

AGE_SEGMENT_PREDICTIONS = f"""
WITH {RATING_SPLIT}, {_AGE_SEGMENT_MEANS}
SELECT DISTINCT user_id, movie_id, age AS segment, coalesce(rating_count, 0) AS support,
       coalesce(mean_rating, (SELECT avg(rating) FROM train)) AS prediction
FROM test JOIN users USING (user_id) LEFT JOIN means USING (age, movie_id)
WHERE age IS NOT NULL
"""

POPULARITY_AMONG_SEGMENTED_USERS = f"""
WITH {RATING_SPLIT}, listed AS ({POPULAR_MOVIES}), segmented AS ({SCALED_PROFILES}),
per_user AS (
    SELECT count(DISTINCT movie_id) AS liked, count(DISTINCT place) AS hits
    FROM test JOIN segmented USING (user_id) LEFT JOIN listed USING (movie_id)
    WHERE rating >= 4 GROUP BY user_id
)
SELECT count(*) AS user_count, avg(hits / 10) AS precision_at_10, avg(hits / liked) AS recall_at_10 FROM per_user
"""
