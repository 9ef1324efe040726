"""Reference SQL for the email profiling and feature extraction jobs."""

from starfold.functions.mail_text import (
    FEATURE_CHARACTERS,
    MAIL_FEATURES,
    FEATURE_WORDS,
)
from starfold.plans.inputs_sql import render_for_each

SPAM_SHARE = """
SELECT count(is_spam) AS mail_count, count(*) FILTER (is_spam = 1) AS spam_count,
       100 * spam_count / nullif(mail_count, 0) AS spam_percent
FROM mails
"""

_FEATURE_PROFILE_TEMPLATE = """
SELECT '{0}' AS feature, count(x) AS value_count, count(*) - count(x) AS missing_count, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS sd_value,
       100 * stddev_pop(x) / nullif(avg(x), 0) AS variation_percent
FROM (SELECT CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END AS x FROM mails)
"""

FEATURE_PROFILE = render_for_each(_FEATURE_PROFILE_TEMPLATE, MAIL_FEATURES, "UNION ALL")

_WORD_FREQUENCY_TEMPLATE = (
    "100 * len([word FOR word IN words IF word = '{0}']) / greatest(len(words), 1)"
)
_CHAR_FREQUENCY_TEMPLATE = "100 * (length(body) - length(replace(body, '{0}', ''))) / greatest(length(body), 1)"

TEXT_FEATURES = f"""
WITH bodies AS (SELECT DISTINCT message_id, coalesce(body, '') AS body FROM mail_bodies),
scanned AS (
    SELECT *, [lower(word) FOR word IN regexp_extract_all(body, '[A-Za-z0-9]+')] AS words,
           [length(run) FOR run IN regexp_extract_all(body, '[A-Z]+')] AS runs
    FROM bodies
)
SELECT message_id, len(words) AS word_count, length(body) AS char_count,
       [{render_for_each(_WORD_FREQUENCY_TEMPLATE, FEATURE_WORDS)}, {render_for_each(_CHAR_FREQUENCY_TEMPLATE, FEATURE_CHARACTERS.values())},
        coalesce(list_avg(runs), 0), coalesce(list_max(runs), 0), coalesce(list_sum(runs), 0)] AS features
FROM scanned
"""
