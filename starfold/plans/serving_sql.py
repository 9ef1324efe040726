"""Reference SQL for the serving jobs, using brute-force pairwise comparison."""

from starfold.plans.collaborative_sql import knn_predictions_sql
from starfold.plans.inputs_sql import VALID_RATINGS

_TRAIN_TEST_CTES = (
    f"{VALID_RATINGS}, train AS (FROM usable), test AS (FROM estimate_log)"
)

STORED_KNN_PREDICTIONS = f"""
SELECT 'user' AS axis, * FROM ({knn_predictions_sql("user_id", "movie_id", _TRAIN_TEST_CTES)})
UNION ALL
SELECT 'item', * FROM ({knn_predictions_sql("movie_id", "user_id", _TRAIN_TEST_CTES)})
"""
