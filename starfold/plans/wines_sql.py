"""Reference SQL for the wine preprocessing jobs."""

from starfold.plans.inputs_sql import VALID_WINES, render_for_each
from starfold.sources.schemas import WINE_FEATURES

CLASS_DISTRIBUTION = """
SELECT quality, count(*) AS sample_count, round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 10000 AS share
FROM wines WHERE quality IS NOT NULL GROUP BY quality
"""

_HOLDOUT = f"""{VALID_WINES},
sizes AS (
    SELECT quality, count(*) AS c, sum(count(*)) OVER () AS n, (sum(count(*)) OVER () + 4) // 5 AS t
    FROM usable_wines GROUP BY quality
),
quotas AS (
    SELECT quality,
           t * c // n + (row_number() OVER (ORDER BY t * c % n DESC, quality) <= t - sum(t * c // n) OVER ())::INT
               AS places
    FROM sizes
),
holdout AS (
    SELECT usable_wines.*,
           CASE WHEN row_number() OVER (PARTITION BY quality ORDER BY md5('42:stratified_holdout:' || sample_id))
                     <= places
                THEN 'test' ELSE 'train' END AS split
    FROM usable_wines JOIN quotas USING (quality)
)"""

STRATIFIED_HOLDOUT = f"WITH {_HOLDOUT} SELECT sample_id, quality, split FROM holdout"

_SCALING_STATS_TEMPLATE = "avg({0}) AS {0}_mean, CASE WHEN min({0}) = max({0}) THEN 1 ELSE stddev_pop({0}) END AS {0}_sd"

STANDARDIZED_WINES = f"""
WITH {_HOLDOUT},
scaling AS (SELECT {render_for_each(_SCALING_STATS_TEMPLATE, WINE_FEATURES)} FROM holdout WHERE split = 'train')
SELECT sample_id, quality, split, [{render_for_each("({0} - {0}_mean) / {0}_sd", WINE_FEATURES)}] AS features
FROM holdout, scaling
"""
