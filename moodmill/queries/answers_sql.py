"""DuckDB queries for evaluating logged LLM responses."""

from moodmill.queries.datasets_sql import (
    PROMPT_LABEL_EXPR,
    class_metrics_sql,
    lower,
    summary_metrics_sql,
    trim,
)

PARSED_ANSWER_COLUMNS = f"""{lower(trim("answer"))} AS raw_answer,
    CASE WHEN contains(raw_answer, 'positive') THEN 'positive' WHEN contains(raw_answer, 'negative') THEN 'negative'
         ELSE 'neutral' END AS predicted,
    NOT regexp_matches(raw_answer, 'positive|negative|neutral') AS invalid"""

PARSED_ANSWERS = f"""
SELECT run_id, row_id, {PARSED_ANSWER_COLUMNS} FROM model_answers WHERE answer IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY call_id) = 1
"""

SCORED_CTE = f"""scored AS (
    SELECT run_id, row_id, predicted, invalid, {PROMPT_LABEL_EXPR} AS label
    FROM ({PARSED_ANSWERS}) JOIN new_reviews USING (row_id) WHERE score BETWEEN 1 AND 5)"""

RUNNING_ACCURACY = f"""
WITH {SCORED_CTE}
SELECT *, ((20000 * n_correct + n_seen) // (2 * n_seen)) / 100 AS accuracy_percent FROM (
    SELECT run_id, row_id, count(*) OVER so_far AS n_seen, count(*) FILTER (label = predicted) OVER so_far AS n_correct,
           count(*) FILTER (invalid) OVER so_far AS n_invalid
    FROM scored WINDOW so_far AS (PARTITION BY run_id ORDER BY row_id))
"""

CONFUSION_MATRIX = f"""
WITH {SCORED_CTE},
classes AS (SELECT run_id, label AS class FROM scored UNION SELECT run_id, predicted FROM scored),
cells AS (SELECT run_id, a.class AS label, b.class AS predicted FROM classes a JOIN classes b USING (run_id))
SELECT run_id, label AS true_label, predicted, count(row_id) AS n_rows
FROM cells LEFT JOIN scored USING (run_id, label, predicted) GROUP BY ALL
"""

CLASS_REPORT = f"""
WITH {SCORED_CTE}, classes AS ({class_metrics_sql("scored", "run_id")})
SELECT run_id, class AS entry, "precision", recall, f1, support FROM classes
UNION ALL
SELECT run_id, 'micro avg', accuracy, accuracy, accuracy, n
FROM (SELECT run_id, avg((label = predicted)::INT) AS accuracy, count(*) AS n FROM scored GROUP BY run_id)
UNION ALL
SELECT run_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
"""

EXPERIMENT_REPORT = f"""
WITH {SCORED_CTE},
counts AS (SELECT run_id, count(*) AS n, count(*) FILTER (invalid) AS n_invalid FROM scored GROUP BY ALL)
SELECT run_id, model, shots, coalesce(n, 0) AS n_scored, coalesce(n_invalid, 0) AS n_invalid,
       round(100 * accuracy, 2) AS accuracy_percent, round(100 * f1_macro, 2) AS f1_macro_percent,
       concat('logs_', translate(model, '/:', '__'), '_t', temperature, '_k', top_k, '_p', top_p, '_', shots,
              'shots.csv') AS log_name
FROM prompt_runs LEFT JOIN counts USING (run_id) LEFT JOIN ({summary_metrics_sql("scored", "run_id")}) USING (run_id)
WHERE task IN ('classify', 'evaluate')
"""
