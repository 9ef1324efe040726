"""Reference SQL query for the benchmark metrics of the item-based and user-based k-NN models."""

from starfold.plans.collaborative_sql import ITEM_KNN_PREDICTIONS, USER_KNN_PREDICTIONS
from starfold.plans.inputs_sql import RATING_SPLIT

NEIGHBOURHOOD_SCORES = f"""
WITH {RATING_SPLIT},
predictions AS (
    SELECT 'item_knn' AS model, * FROM ({ITEM_KNN_PREDICTIONS})
    UNION ALL
    SELECT 'user_knn', * FROM ({USER_KNN_PREDICTIONS})
),
scored AS (
    SELECT *, row_number() OVER (one_user ORDER BY round(prediction, 9) DESC, movie_id, rating) AS place,
           row_number() OVER (one_user ORDER BY rating DESC) AS ideal_place,
           place <= 10 AND round(prediction, 9) >= 4 AS offered
    FROM test JOIN predictions USING (user_id, movie_id)
    WINDOW one_user AS (PARTITION BY model, user_id)
),
per_user AS (
    SELECT model, count(*) AS n, sum((rating - prediction) ** 2) AS squares, sum(abs(rating - prediction)) AS misses,
           count(*) FILTER (offered AND rating >= 4) AS hits, count(*) FILTER (offered) AS offers,
           count(*) FILTER (rating >= 4) AS liked, sum(rating / log2(place + 1)) FILTER (place <= 10) AS gain,
           sum(rating / log2(ideal_place + 1)) FILTER (ideal_place <= 10) AS ideal
    FROM scored GROUP BY model, user_id
)
SELECT model, sum(n)::BIGINT AS scored_rows, sqrt(sum(squares) / sum(n)) AS rmse, sum(misses) / sum(n) AS mae,
       avg(hits / greatest(offers, 1)) AS precision_at_10, avg(hits / greatest(liked, 1)) AS recall_at_10,
       count(*) AS user_count, avg(gain / ideal) AS ndcg_at_10
FROM per_user GROUP BY model
"""
