"""DuckDB SQL for the expected output of the streaming queries once all input has been processed."""

from moodmill.queries.answers_sql import PARSED_ANSWER_COLUMNS
from moodmill.queries.datasets_sql import LABEL_EXPR, PROMPT_LABEL_EXPR, lower, trim
from moodmill.queries.models_sql import naive_bayes_ctes

STREAMED_PREDICTIONS = f"WITH {naive_bayes_ctes('train')} SELECT row_id, predicted, probability FROM predictions"

STREAMED_CLASS_BALANCE = f"""
SELECT label, n_rows, 100 * n_rows / sum(n_rows) OVER () AS "percent", last_received_at,
       min(n_rows) OVER () / max(n_rows) OVER () AS imbalance_ratio, imbalance_ratio < 0.05 AS needs_balancing
FROM (SELECT {LABEL_EXPR} AS label, count(*) AS n_rows, max(received_at) AS last_received_at
      FROM new_reviews WHERE score BETWEEN 1 AND 5 GROUP BY ALL)
"""

HOURLY_ANSWER_METRICS = f"""
WITH calls AS (SELECT DISTINCT *, {PARSED_ANSWER_COLUMNS} FROM model_answers)
SELECT run_id, date_trunc('hour', answered_at) AS hour_start, count(*) AS n_calls,
       count(*) - count(answer) AS n_failed, count(*) FILTER (invalid) AS n_invalid,
       count(answer) FILTER (score BETWEEN 1 AND 5) AS n_scored,
       count(answer) FILTER (predicted = {PROMPT_LABEL_EXPR}) AS n_correct, n_correct / nullif(n_scored, 0) AS accuracy
FROM calls LEFT JOIN new_reviews USING (row_id) GROUP BY run_id, hour_start
"""

DISTINCT_PARAPHRASES = f"""
WITH calls AS (SELECT DISTINCT call_id, row_id, {trim("answer")} AS text FROM paraphrases)
SELECT min(call_id) AS call_id, arg_min(row_id, call_id) AS row_id, arg_min(text, call_id) AS accepted_text,
       count(*) AS n_calls
FROM calls JOIN reviews USING (row_id)
WHERE length(text) > 5 AND {lower("text")} != {lower(trim("coalesce(content, '')"))}
GROUP BY {lower("text")}
"""
