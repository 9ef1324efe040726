"""Reference SQL queries for the expected output of the exploration jobs."""

from starfold.plans.inputs_sql import (
    ACTIVE_USERS,
    AGE_LABEL,
    OCCUPATION_LABEL,
    VALID_RATINGS,
)

DATASET_TOTALS = """
SELECT *, 1 - ratings / nullif(users::DOUBLE * movies, 0) AS sparsity
FROM (SELECT (SELECT count(*) FROM users) AS users, (SELECT count(*) FROM movies) AS movies,
             (SELECT count(*) FROM ratings) AS ratings)
"""

RATING_HISTOGRAM = "SELECT rating, count(*) AS rating_count FROM ratings WHERE rating IS NOT NULL GROUP BY rating"

COHORT_SIZES = f"""
SELECT attribute, label, count(*) AS user_count
FROM (SELECT 'gender' AS attribute, gender AS label FROM users
      UNION ALL SELECT 'age', {AGE_LABEL} FROM users
      UNION ALL SELECT 'occupation', {OCCUPATION_LABEL} FROM users)
WHERE label IS NOT NULL
GROUP BY ALL
"""

USER_ACTIVITY = f"""
WITH {ACTIVE_USERS}
SELECT user_id, gender, age_label, occupation_label, rating_count, mean_rating FROM active_users
"""

HEAVY_EXTREME_AGE_USERS = f"""
WITH {ACTIVE_USERS}
SELECT user_id, row_number() OVER (ORDER BY rating_count DESC, user_id) AS place, age_label, rating_count, mean_rating
FROM active_users WHERE age IN (1, 56) AND rating_count > 500
"""

EXTREME_AGE_BAND_DISTRIBUTION = f"""
WITH {ACTIVE_USERS},
means AS (SELECT age_label, mean_rating AS mean FROM active_users WHERE age IN (1, 56) AND rating_count > 0),
quartiles AS (
    SELECT age_label, quantile_cont(mean, 0.25) AS q1, quantile_cont(mean, 0.5) AS median,
           quantile_cont(mean, 0.75) AS q3
    FROM means GROUP BY age_label
),
fenced AS (
    SELECT *, mean BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM means JOIN quartiles USING (age_label)
)
SELECT age_label, count(*) AS user_count, q1, median, q3, min(mean) FILTER (inside) AS lower_whisker,
       max(mean) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS beyond_count
FROM fenced GROUP BY ALL
"""

COHORT_MEANS = f"""
WITH taken AS (SELECT * FROM ratings JOIN users USING (user_id) WHERE rating IS NOT NULL),
labelled AS (
    SELECT 'gender' AS attribute, gender AS label, gender IN ('F', 'M') AS known, 0 AS code, rating FROM taken
    UNION ALL
    SELECT 'age', {AGE_LABEL}, age IN (1, 18, 25, 35, 45, 50, 56), age, rating FROM taken
    UNION ALL
    SELECT 'occupation', {OCCUPATION_LABEL}, occupation BETWEEN 0 AND 20, occupation, rating FROM taken
)
SELECT attribute, label, (row_number() OVER (PARTITION BY attribute ORDER BY known DESC, code, label))::INT AS place,
       count(*) AS rating_count, avg(rating) AS mean_rating, avg(rating) - (SELECT avg(rating) FROM taken) AS difference
FROM labelled WHERE label IS NOT NULL
GROUP BY attribute, label, known, code
"""

OUTLIER_USERS = f"""
WITH {ACTIVE_USERS}
SELECT user_id, rating_count, row_count AS flagged_rows, (sum(row_count) OVER ())::BIGINT AS total_flagged_rows
FROM active_users WHERE age = 1 AND rating_count > 500
"""

LONG_TAIL = f"""
WITH {VALID_RATINGS},
counts AS (SELECT movie_id, count(rating) AS rating_count FROM movies LEFT JOIN usable USING (movie_id) GROUP BY ALL)
SELECT movie_id, row_number() OVER curve AS place, rating_count,
       sum(rating_count) OVER curve / nullif(sum(rating_count) OVER (), 0) AS cumulative_share
FROM counts
WINDOW curve AS (ORDER BY rating_count DESC, movie_id)
"""

EXPLORATION_REPORT = f"""
SELECT 'totals' AS section, unnest(['users', 'movies', 'ratings', 'sparsity']) AS label,
       unnest([users, movies, ratings, sparsity]) AS figure
FROM ({DATASET_TOTALS})
UNION ALL SELECT 'rating_count', rating::VARCHAR, rating_count FROM ({RATING_HISTOGRAM})
UNION ALL SELECT 'users_by_' || attribute, label, user_count FROM ({COHORT_SIZES}) WHERE attribute <> 'gender'
UNION ALL SELECT 'mean_by_' || attribute, label, mean_rating FROM ({COHORT_MEANS}) WHERE attribute <> 'occupation'
"""

MASTER_TABLE = f"""
SELECT *, coalesce(age = 1 AND user_rating_count > 500, false) AS is_outlier
FROM (
    SELECT ratings.*, gender, age, occupation, zip_code, {AGE_LABEL} AS age_label,
           {OCCUPATION_LABEL} AS occupation_label, title, genres,
           CASE WHEN user_id IS NOT NULL THEN count(rating) OVER (PARTITION BY user_id) END AS user_rating_count
    FROM ratings LEFT JOIN users USING (user_id) LEFT JOIN movies USING (movie_id)
)
"""

# Exact baselines for the two approximate reports.

EXACT_COHORT_REACH = f"""
WITH {VALID_RATINGS}
SELECT cohort, count(*) AS rating_count, count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count
FROM (SELECT *, unnest([coalesce(age::VARCHAR, 'unknown'), 'all']) AS cohort
      FROM usable LEFT JOIN users USING (user_id))
GROUP BY cohort
"""

SORTED_BAND_MEANS = f"""
WITH {ACTIVE_USERS}
SELECT age, list(mean_rating ORDER BY mean_rating) AS means
FROM active_users WHERE age IS NOT NULL AND rating_count > 0 GROUP BY age
"""
