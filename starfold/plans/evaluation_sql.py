"""Reference SQL queries for the expected output of the evaluation jobs."""

from starfold.plans.inputs_sql import render_for_each

_CLASS_SCORES = """
examples AS (SELECT DISTINCT * FROM label_log WHERE truth IS NOT NULL AND predicted IS NOT NULL),
run_labels AS (SELECT run_id, truth AS label FROM examples UNION SELECT run_id, predicted FROM examples),
classes AS (
    SELECT run_id, label, count(*) FILTER (truth = label) AS support, count(*) FILTER (predicted = label) AS given,
           count(*) FILTER (truth = label AND predicted = label) AS hits,
           hits / greatest(given, 1) AS p, hits / greatest(support, 1) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM run_labels JOIN examples USING (run_id) GROUP BY run_id, label
)"""

CLASSIFIER_SCORES = f"""
WITH {_CLASS_SCORES}
SELECT run_id, sum(support)::BIGINT AS example_count, sum(hits) / sum(support) AS accuracy,
       coalesce(max(f1) FILTER (label = 1), 0) AS binary_f1, avg(f1) AS macro_f1
FROM classes GROUP BY run_id
"""

CLASS_REPORT = f"""
WITH {_CLASS_SCORES}
SELECT run_id, label::VARCHAR AS entry, p AS precision_score, r AS recall_score, f1 AS f1_score, support FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', {render_for_each("sum({} * support) / sum(support)", ["p", "r", "f1"])}, sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY run_id
"""

_SCORED = """
scored AS (
    SELECT *, row_number() OVER (PARTITION BY model, user_id ORDER BY estimate DESC, movie_id) AS place,
           row_number() OVER (PARTITION BY model, user_id ORDER BY rating DESC) AS ideal_place
    FROM (SELECT DISTINCT * FROM estimate_log WHERE rating BETWEEN 1 AND 5 AND isfinite(estimate))
)"""

RATING_ERRORS = f"""
WITH {_SCORED}
SELECT model, count(*) AS scored_rows, sqrt(avg((rating - estimate) ** 2)) AS rmse, avg(abs(rating - estimate)) AS mae
FROM scored GROUP BY model
"""

TOP_ESTIMATES = """
SELECT model, user_id, (row_number() OVER (PARTITION BY model, user_id ORDER BY estimate DESC, movie_id))::INT AS place,
       movie_id, estimate, rating
FROM (SELECT DISTINCT * FROM estimate_log WHERE isfinite(estimate))
QUALIFY place <= 10
"""

PRECISION_RECALL = f"""
WITH {_SCORED},
per_user AS (
    SELECT model, count(*) FILTER (rating >= 4) AS liked, count(*) FILTER (place <= 10 AND estimate >= 4) AS offered,
           count(*) FILTER (place <= 10 AND estimate >= 4 AND rating >= 4) AS hits
    FROM scored GROUP BY model, user_id
)
SELECT model, count(*) AS user_count, avg(hits / greatest(offered, 1)) AS precision_at_10,
       avg(hits / greatest(liked, 1)) AS recall_at_10
FROM per_user GROUP BY model
"""

NDCG = f"""
WITH {_SCORED},
per_user AS (
    SELECT model, sum(rating / log2(place + 1)) FILTER (place <= 10) AS gain,
           sum(rating / log2(ideal_place + 1)) FILTER (ideal_place <= 10) AS ideal
    FROM scored GROUP BY model, user_id
)
SELECT model, count(*) AS user_count, avg(gain / ideal) AS ndcg_at_10 FROM per_user GROUP BY model
"""

MODEL_COMPARISON = f"""
WITH figures AS (
    SELECT model, unnest(['rmse', 'precision_at_10', 'recall_at_10']) AS metric,
           unnest([rmse, precision_at_10, recall_at_10]) AS figure, unnest([-1, 1, 1]) AS direction
    FROM ({RATING_ERRORS}) JOIN ({PRECISION_RECALL}) USING (model)
)
SELECT a.metric, a.model, b.model AS rival, a.figure AS model_value, b.figure AS rival_value,
       a.figure - b.figure AS difference, 100 * (a.figure - b.figure) / nullif(b.figure, 0) AS "percent",
       bool_and(a.direction * round(a.figure, 9) > a.direction * round(b.figure, 9))
           OVER (PARTITION BY a.metric, a.model) AS beats_all
FROM figures a JOIN figures b ON a.metric = b.metric AND a.model <> b.model
"""

_MODEL_COLUMN_TEMPLATE = (
    "max(estimate) FILTER (model = '{0}' AND isfinite(estimate)) AS {0}"
)

ESTIMATES_SIDE_BY_SIDE = f"""
SELECT user_id, movie_id, title, max(rating) AS rating, {render_for_each(_MODEL_COLUMN_TEMPLATE, ["alder", "birch", "cedar", "flat"])}
FROM estimate_log LEFT JOIN movies USING (movie_id)
GROUP BY user_id, movie_id, title
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY movie_id) <= 5
"""

# Upper-tail probability of ``chi_square`` with ``k - 1`` degrees of freedom, by Simpson's rule on the chi density.
_P_VALUE = """list_sum([
    CASE WHEN i IN (0, 8000) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
    * (sqrt(chi_square) + i / 400) ** (k - 2) * exp(-0.5 * (sqrt(chi_square) + i / 400) ** 2)
    FOR i IN range(8001)
]) / 1200 / (2 ** ((k - 3) / 2) * gamma((k - 1) / 2))"""

USER_RANK_TEST = f"""
WITH {_SCORED},
shared AS (
    SELECT * FROM scored
    QUALIFY count(*) OVER (PARTITION BY user_id, movie_id) = (SELECT count(DISTINCT model) FROM scored)
),
ranked AS (
    SELECT model,
           row_number() OVER (PARTITION BY user_id ORDER BY round(sqrt(avg((rating - estimate) ** 2)), 9), model) AS r
    FROM shared GROUP BY user_id, model
),
means AS (SELECT model, count(*) AS n, avg(r) AS mean_rank, count(*) OVER () AS k FROM ranked GROUP BY model),
tested AS (
    SELECT *, 12 * n / (k * (k + 1)) * sum((mean_rank - (k + 1) / 2) ** 2) OVER () AS chi_square FROM means WHERE k >= 2
)
SELECT model, n AS user_count, mean_rank, chi_square, CASE WHEN p < 1e-12 THEN 0 ELSE p END AS p_value
FROM (SELECT *, {_P_VALUE} AS p FROM tested)
"""

_FINITE_SCORES = "scores AS (SELECT DISTINCT * FROM fold_scores WHERE isfinite(score))"

FOLD_SUMMARY = f"""
WITH {_FINITE_SCORES}
SELECT experiment_id, metric, model_no, 'Fold ' || fold AS entry, score AS figure FROM scores
UNION ALL SELECT experiment_id, metric, model_no, 'avg', avg(score) FROM scores GROUP BY ALL
UNION ALL SELECT experiment_id, metric, model_no, 'stdev', stddev_pop(score) FROM scores GROUP BY ALL
"""

BEST_MODELS = f"""
WITH {_FINITE_SCORES}
SELECT experiment_id, model_no, count(*) AS fold_count, avg(score) AS mean_score, stddev_pop(score) AS sd_score
FROM scores WHERE metric = 'accuracy' GROUP BY experiment_id, model_no
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY round(avg(score), 9) DESC, model_no) = 1
"""

_RANKS = f"""{_FINITE_SCORES},
entrants AS (SELECT experiment_id, metric, count(DISTINCT model_no) AS k FROM fold_scores GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (one_fold ORDER BY if(metric = 'train_time', score, -score), model_no) AS fold_rank
    FROM scores JOIN entrants USING (experiment_id, metric)
    WINDOW one_fold AS (PARTITION BY experiment_id, metric, fold)
    QUALIFY count(*) OVER one_fold = k
),
means AS (
    SELECT experiment_id, metric, model_no, k, count(*) AS n, avg(fold_rank) AS mean_rank FROM ranked GROUP BY ALL
)"""

FOLD_RANKS = f"""
WITH {_RANKS}
SELECT experiment_id, metric, fold, model_no, score, fold_rank::INT AS fold_rank, mean_rank
FROM ranked JOIN means USING (experiment_id, metric, model_no)
"""

AVERAGE_RANKS = f"""
WITH {_RANKS}
SELECT experiment_id, metric, model_no, avg(shared_rank) AS mean_rank, count(*) AS fold_count
FROM (SELECT *, avg(fold_rank) OVER (PARTITION BY experiment_id, metric, fold, score) AS shared_rank FROM ranked)
GROUP BY ALL
"""

_FRIEDMAN_CTES = f"""{_RANKS},
statistics AS (
    SELECT experiment_id, metric, k, n, 12 * n / (k * (k + 1)) * sum((mean_rank - (k + 1) / 2) ** 2) AS chi_square
    FROM means WHERE k >= 2 GROUP BY experiment_id, metric, k, n
),
tests AS (SELECT *, {_P_VALUE} AS p FROM statistics)"""

FRIEDMAN_TESTS = f"""
WITH {_FRIEDMAN_CTES}
SELECT experiment_id, metric, k::INT AS model_count, n::INT AS fold_count, chi_square,
       CASE WHEN p < 1e-12 THEN 0 ELSE p END AS p_value, p < 0.05 AS significant
FROM tests
"""

NEMENYI_TESTS = f"""
WITH {_FRIEDMAN_CTES},
gaps AS (
    SELECT experiment_id, metric, a.model_no AS model_a, b.model_no AS model_b,
           abs(a.mean_rank - b.mean_rank) AS rank_gap,
           [1.960, 2.343, 2.569, 2.728, 2.850, 2.949, 3.031, 3.102, 3.164][a.k - 1] * sqrt(a.k * (a.k + 1) / (6 * a.n))
               AS critical_difference
    FROM tests JOIN means a USING (experiment_id, metric) JOIN means b USING (experiment_id, metric)
    WHERE p < 0.05 AND a.k <= 10 AND a.model_no < b.model_no
)
SELECT *, rank_gap > critical_difference AS differs,
       bool_or(rank_gap > critical_difference) OVER (PARTITION BY experiment_id, metric) AS any_differs
FROM gaps
"""
