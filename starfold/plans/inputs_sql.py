"""Shared SQL fragments for the reference queries that tests compare job output against.

The queries run on DuckDB, with each input table registered as a view. They define the expected
output of each job as simply as possible and are not designed to scale.
"""

from collections.abc import Iterable, Mapping

from starfold.functions.demographics import AGE_LABELS, OCCUPATION_LABELS
from starfold.sources.schemas import WINE_FEATURES


def case_expression(column: str, mapping: Mapping, default: str = "NULL") -> str:
    """Build a CASE expression that translates a column's values using a mapping."""
    branches = " ".join(
        f"WHEN {key!r} THEN {value!r}" for key, value in mapping.items()
    )
    return f"CASE {column} {branches} ELSE {default} END"


def render_for_each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Render a template once per name and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


AGE_LABEL = case_expression("age", AGE_LABELS, "age::VARCHAR")
OCCUPATION_LABEL = case_expression(
    "occupation", OCCUPATION_LABELS, "occupation::VARCHAR"
)

VALID_RATINGS = """
usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
)"""

RATING_SPLIT = f"""{VALID_RATINGS},
split_ratings AS (
    SELECT *,
           CASE WHEN row_number() OVER (
                         PARTITION BY user_id
                         ORDER BY md5('42:' || user_id || ':' || movie_id), rating, ts NULLS FIRST
                     ) <= round(0.8 * count(*) OVER (PARTITION BY user_id))
                THEN 'train' ELSE 'test' END AS split
    FROM usable
),
train AS (SELECT user_id, movie_id, rating FROM split_ratings WHERE split = 'train'),
test AS (SELECT user_id, movie_id, rating FROM split_ratings WHERE split = 'test')"""

ACTIVE_USERS = f"""
active_users AS (
    SELECT user_id, gender, age, {AGE_LABEL} AS age_label, {OCCUPATION_LABEL} AS occupation_label,
           count(*) AS row_count, count(rating) AS rating_count, avg(rating) AS mean_rating
    FROM users JOIN ratings USING (user_id)
    GROUP BY ALL
)"""

VALID_WINES = f"""
usable_wines AS (
    SELECT * FROM wines WHERE quality IS NOT NULL AND {render_for_each("isfinite({})", WINE_FEATURES, " AND ")}
)"""
