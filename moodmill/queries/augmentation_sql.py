"""DuckDB query for the augmentation plan."""

from moodmill.queries.datasets_sql import PROMPT_LABEL_EXPR

AUGMENTATION_PLAN = f"""
SELECT *, least(deficit, 2 * n_rows) AS n_slots, n_slots < deficit AS limited FROM (
    SELECT {PROMPT_LABEL_EXPR} AS label, count(*) AS n_rows, max(count(*)) OVER () - count(*) AS deficit
    FROM reviews WHERE score BETWEEN 1 AND 5 GROUP BY label)
"""
