"""Reference SQL for the output of the rating streams after all input has been processed."""

from starfold.plans.ingestion_sql import VALIDATED_LINES
from starfold.plans.inputs_sql import ACTIVE_USERS, VALID_RATINGS

ENRICHED_RATINGS = f"""
WITH {VALIDATED_LINES}
SELECT delivered_ratings.*, gender, age, occupation, title
FROM delivered_ratings LEFT JOIN users USING (user_id) LEFT JOIN movies USING (movie_id)
"""

MOVIE_STATISTICS = f"""
WITH {VALID_RATINGS}
SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating, count(*) FILTER (rating >= 4) AS liked_count,
       max(ts) AS last_ts
FROM usable GROUP BY movie_id
"""

DAILY_HISTOGRAM = f"""
WITH {VALID_RATINGS}
SELECT DATE '1970-01-01' + (ts // 86400)::INT AS rating_day, rating, count(*) AS rating_count
FROM usable WHERE ts >= 0 AND ts < epoch(DATE '2100-01-01')
GROUP BY ALL
"""

OUTLIER_TOTALS = f"""
WITH {ACTIVE_USERS}
SELECT user_id, rating_count, mean_rating FROM active_users WHERE age = 1 AND rating_count > 500
"""
