"""DuckDB SQL for the prompt queries that do not depend on sampled few-shot examples."""

from moodmill.plans.experiments import BLANK_TEXT_OUTPUT
from moodmill.queries.answers_sql import PARSED_ANSWERS
from moodmill.queries.datasets_sql import PROMPT_LABEL_EXPR, null_if_blank, trim

ZERO_SHOT_PROMPTS = f"""
SELECT run_id, row_id, replace(prompt_zero, '{{review}}', {trim("content")}) AS prompt
FROM prompt_runs, new_reviews WHERE shots = 0 AND task IN ('classify', 'evaluate') AND {trim("content")} != ''
"""

EVALUATED_REVIEWS = f"""
SELECT run_id, row_id, if(score IS NULL, NULL, coalesce({PROMPT_LABEL_EXPR}, 'neutral')) AS label,
       CASE WHEN {null_if_blank("content")} IS NULL THEN 'blank' WHEN raw_answer IS NULL THEN 'failed'
            WHEN invalid THEN 'invalid' ELSE 'ok' END AS status,
       if(status = 'ok', predicted, 'neutral') AS llm_prediction,
       if(status = 'blank', '{BLANK_TEXT_OUTPUT}', raw_answer) AS llm_raw_output
FROM (FROM prompt_runs, new_reviews WHERE task = 'evaluate') LEFT JOIN ({PARSED_ANSWERS}) USING (run_id, row_id)
"""

ANSWERS_WITHIN_THREE_ATTEMPTS = f"""
WITH attempts AS (
    SELECT *, dense_rank() OVER (PARTITION BY run_id, row_id ORDER BY call_id) AS attempt FROM model_answers),
successes AS (
    SELECT run_id, row_id, min(attempt) AS attempt, arg_min(answer, attempt) AS answer
    FROM attempts WHERE attempt <= 3 AND answer IS NOT NULL GROUP BY run_id, row_id)
SELECT run_id, row_id, coalesce(attempt, 3)::INT AS n_attempts, answer
FROM ({ZERO_SHOT_PROMPTS}) LEFT JOIN successes USING (run_id, row_id)
"""
