"""Reference SQL queries for the expected output of the ingestion jobs."""

from starfold.plans.inputs_sql import AGE_LABEL, OCCUPATION_LABEL, VALID_RATINGS
from starfold.sources.schemas import WINE_FEATURES

_INTEGER_PATTERN = "[0-9]{1,18}"
_OPTIONAL_CODE_PATTERN = "[0-9]{0,9}"
_DECIMAL_PATTERN = r"-?[0-9]{1,18}(\.[0-9]{1,18})?"

VALIDATED_LINES = f"""
decoded AS (
    SELECT *, coalesce(array_to_string(
               [chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(line_bytes), '..')], ''), '') AS line
    FROM feed_lines
),
fields AS (
    SELECT *, string_split(line, CASE feed WHEN 'wines' THEN ';' WHEN 'mails' THEN ',' ELSE '::' END) AS f,
           len([one FOR one IN f[:-2] IF regexp_full_match(one, '{_DECIMAL_PATTERN}')]) AS decimals
    FROM decoded
),
checked AS (
    SELECT *, coalesce(CASE feed
        WHEN 'ratings' THEN regexp_full_match(line, '{_INTEGER_PATTERN}::{_INTEGER_PATTERN}::0{{0,17}}[1-5]::{_INTEGER_PATTERN}')
        WHEN 'users' THEN len(f) = 5 AND regexp_full_match(f[1], '{_INTEGER_PATTERN}')
                          AND regexp_full_match(f[3], '{_OPTIONAL_CODE_PATTERN}') AND regexp_full_match(f[4], '{_OPTIONAL_CODE_PATTERN}')
        WHEN 'movies' THEN len(f) = 3 AND regexp_full_match(f[1], '{_INTEGER_PATTERN}')
        WHEN 'wines' THEN line_no <> 1 AND len(f) = 12 AND decimals = 11 AND regexp_full_match(f[12], '0?[0-9]|10')
        WHEN 'mails' THEN len(f) = 58 AND decimals = 57 AND f[58] IN ('0', '1')
    END, false) AS good
    FROM fields
),
delivered_ratings AS (
    SELECT line_id, f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, f[3]::INT AS rating, f[4]::BIGINT AS ts
    FROM checked WHERE good AND feed = 'ratings'
)"""

INGESTED_RATINGS = f"WITH {VALIDATED_LINES} SELECT user_id, movie_id, rating, ts FROM delivered_ratings"

INGESTED_USERS = f"""
WITH {VALIDATED_LINES}
SELECT f[1]::BIGINT AS user_id, nullif(f[2], '') AS gender, nullif(f[3], '')::INT AS age,
       nullif(f[4], '')::INT AS occupation, nullif(f[5], '') AS zip_code,
       {AGE_LABEL} AS age_label, {OCCUPATION_LABEL} AS occupation_label
FROM checked WHERE good AND feed = 'users'
"""

INGESTED_MOVIES = f"""
WITH {VALIDATED_LINES}
SELECT f[1]::BIGINT AS movie_id, nullif(f[2], '') AS title, nullif(f[3], '') AS genres
FROM checked WHERE good AND feed = 'movies'
"""

_WINE_FIELDS = ", ".join(
    f"f[{position}]::DOUBLE AS {name}"
    for position, name in enumerate(WINE_FEATURES, start=1)
)

INGESTED_WINES = f"""
WITH {VALIDATED_LINES}
SELECT {_WINE_FIELDS}, f[12]::INT AS quality FROM checked WHERE good AND feed = 'wines'
"""

INGESTED_MAILS = f"""
WITH {VALIDATED_LINES}
SELECT [one::DOUBLE FOR one IN f[:57]] AS features, f[58]::INT AS is_spam FROM checked WHERE good AND feed = 'mails'
"""

LOAD_LEDGER = f"""
WITH {VALIDATED_LINES}
SELECT feed, file_name, count(*) AS line_count, count(*) FILTER (good) AS loaded,
       count(*) FILTER (line = '') AS skipped, count(*) FILTER (NOT good AND line <> '') AS rejected,
       count(DISTINCT CASE WHEN good THEN f[1]::BIGINT END) AS distinct_ids
FROM checked WHERE feed IN ('ratings', 'users', 'movies')
GROUP BY feed, file_name
"""

MERGED_RATINGS = f"""
WITH {VALIDATED_LINES}, {VALID_RATINGS},
both_sides AS (
    SELECT user_id, movie_id, rating, ts, 0 AS delivered FROM usable
    UNION ALL
    SELECT user_id, movie_id, rating, ts, 1 FROM delivered_ratings
)
SELECT user_id, movie_id, rating, ts,
       CASE WHEN min(delivered) OVER pair = 1 THEN 'inserted' WHEN delivered = 1 THEN 'updated' ELSE 'kept' END
           AS outcome
FROM both_sides
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY ts DESC NULLS LAST, delivered DESC, rating DESC) = 1
"""

DATA_QUALITY_AUDIT = """
WITH failing(table_name, check_name, failing_rows) AS (
    SELECT 'ratings', 'null_field', count(*) FROM ratings
    WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL
    UNION ALL
    SELECT 'ratings', 'off_scale', count(*) FROM ratings WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT 'ratings', 'repeated_row', count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) FROM ratings
    UNION ALL
    SELECT 'ratings', 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
    UNION ALL
    SELECT 'ratings', 'unknown_user', count(user_id) FROM ratings ANTI JOIN users USING (user_id)
    UNION ALL
    SELECT 'ratings', 'unknown_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL
    SELECT 'users', 'null_field', count(*) FROM users
    WHERE gender IS NULL OR age IS NULL OR occupation IS NULL OR zip_code IS NULL
    UNION ALL
    SELECT 'users', 'unknown_code', count(*) FROM users
    WHERE gender NOT IN ('F', 'M') OR age NOT IN (1, 18, 25, 35, 45, 50, 56) OR occupation NOT BETWEEN 0 AND 20
    UNION ALL
    SELECT 'users', 'few_ratings', count(*) FROM users
    WHERE (SELECT count(*) FROM ratings WHERE ratings.user_id = users.user_id) < 20
    UNION ALL
    SELECT 'movies', 'null_field', count(*) FROM movies WHERE title IS NULL OR genres IS NULL
    UNION ALL
    SELECT 'movies', 'repeated_title', count(title) - count(DISTINCT title) FROM movies
    UNION ALL
    SELECT 'movies', 'never_rated', count(*) FROM movies ANTI JOIN ratings USING (movie_id)
),
totals(table_name, total_rows) AS (
    SELECT 'ratings', count(*) FROM ratings
    UNION ALL SELECT 'users', count(*) FROM users
    UNION ALL SELECT 'movies', count(*) FROM movies
)
SELECT * FROM failing JOIN totals USING (table_name)
"""
