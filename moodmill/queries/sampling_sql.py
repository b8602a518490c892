"""DuckDB SQL for the sampling queries that involve no randomness."""

from moodmill.queries.datasets_sql import RATED_REVIEWS_CTE


def stratified_fold_expr(order_by: str) -> str:
    row_index = f"row_number() OVER (PARTITION BY label ORDER BY {order_by}) - 1"
    return f"(5 * ({row_index}) // count(*) OVER (PARTITION BY label))::INT"


CONSECUTIVE_FOLDS = f"WITH {RATED_REVIEWS_CTE} SELECT row_id, label, {stratified_fold_expr('row_id')} AS fold FROM rated"

REAL_AND_SYNTHETIC_ROWS = """
SELECT 'real' AS origin, * FROM reviews WHERE score BETWEEN 1 AND 5
UNION ALL BY NAME
SELECT 'synthetic' AS origin, * FROM synthetic_reviews
"""
