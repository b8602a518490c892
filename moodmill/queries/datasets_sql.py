"""Building blocks of the DuckDB statements that restate query results."""

from moodmill.functions.text import SPACE_CHAR_CLASS


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^[{SPACE_CHAR_CLASS}]+|[{SPACE_CHAR_CLASS}]+$', '', 'g')"


def null_if_blank(text: str) -> str:
    return f"nullif({trim(text)}, '')"


def lower(text: str) -> str:
    """Full Unicode lower-casing: DuckDB's own lacks the rules for a dotted capital I and a final sigma."""
    dotted = f"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted}, '([\p{{Lu}}\p{{Ll}}]\pM*)Σ($|[^\pL])', '\1ς\2', 'g'))"


def finite_or_null(number: str) -> str:
    return f"CASE WHEN isfinite({number}::DOUBLE) THEN {number}::DOUBLE END"


def class_metrics_sql(predictions: str, groups: str) -> str:
    """Per group and class of a relation with `label` and `predicted`: its counts, precision, recall and F1."""
    return f"""
    SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS "precision",
           coalesce(n_correct / nullif(support, 0), 0) AS recall, 2 * n_correct / (support + n_predicted) AS f1
    FROM (
        SELECT {groups}, class, count(*) FILTER (label = class) AS support,
               count(*) FILTER (predicted = class) AS n_predicted, count(*) FILTER (label = predicted) AS n_correct
        FROM (SELECT *, unnest(list_distinct([label, predicted])) AS class FROM {predictions})
        GROUP BY ALL)"""


def summary_metrics_sql(predictions: str, groups: str) -> str:
    return f"""
    SELECT {groups}, sum(n_correct) / sum(support) AS accuracy, avg("precision") AS precision_macro,
           avg(recall) AS recall_macro, avg(f1) AS f1_macro, sum(n_correct) / sum(support) AS f1_micro,
           sum(f1 * support) / sum(support) AS f1_weighted
    FROM ({class_metrics_sql(predictions, groups)}) GROUP BY ALL"""


LABEL_EXPR = "CASE WHEN score IN (1, 2) THEN 'negativo' WHEN score = 3 THEN 'neutro' WHEN score IN (4, 5) THEN 'positivo' END"
PROMPT_LABEL_EXPR = "CASE WHEN score IN (1, 2) THEN 'negative' WHEN score = 3 THEN 'neutral' WHEN score IN (4, 5) THEN 'positive' END"
RATED_REVIEWS_CTE = f"rated AS (SELECT *, {LABEL_EXPR} AS label FROM reviews WHERE score BETWEEN 1 AND 5)"
COMPLETE_SPECIMENS_CTE = """measured AS (
    SELECT specimen_id AS id, species AS label, [sepal_length, sepal_width, petal_length, petal_width] AS vector
    FROM specimens
    WHERE isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width))"""
