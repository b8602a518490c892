"""DuckDB queries for the model comparisons that need neither random sampling nor stemming."""

from moodmill.queries.answers_sql import SCORED_CTE
from moodmill.queries.datasets_sql import class_metrics_sql, summary_metrics_sql
from moodmill.queries.models_sql import naive_bayes_ctes

AUGMENTATION_GAIN = " UNION ALL ".join(
    f"""(
    WITH {naive_bayes_ctes(*sources)}, rated AS (FROM predictions WHERE label IS NOT NULL)
    SELECT '{variant}' AS variant, label, n_train, coalesce("precision", 0) AS "precision",
           coalesce(recall, 0) AS recall, coalesce(f1, 0) AS f1, coalesce(support, 0) AS support
    FROM (SELECT label, count(*) AS n_train FROM documents WHERE source != 'new' GROUP BY ALL)
    LEFT JOIN ({class_metrics_sql("rated", "fold")}) ON class = label)"""
    for variant, sources in (("real", ["train"]), ("augmented", ["train", "synthetic"]))
)

PROMPT_CLASSIFIER_COMPARISON = f"""
WITH {naive_bayes_ctes("train")}, {SCORED_CTE},
both_sides AS (
    SELECT run_id, scored.label, scored.predicted AS prompted,
           CASE predictions.predicted WHEN 'negativo' THEN 'negative' WHEN 'neutro' THEN 'neutral'
                ELSE 'positive' END AS predicted
    FROM scored JOIN predictions USING (row_id))
SELECT * FROM (
    SELECT run_id, count(*) FILTER (prompted = label AND predicted = label) AS both_right,
           count(*) FILTER (prompted = label AND predicted != label) AS only_llm,
           count(*) FILTER (prompted != label AND predicted = label) AS only_classifier,
           count(*) FILTER (prompted != label AND predicted != label) AS both_wrong
    FROM both_sides GROUP BY ALL)
JOIN (SELECT run_id, f1_macro AS llm_f1_macro FROM ({summary_metrics_sql("scored", "run_id")})) USING (run_id)
JOIN (SELECT run_id, f1_macro AS classifier_f1_macro FROM ({summary_metrics_sql("both_sides", "run_id")})) USING (run_id)
"""
