"""DuckDB equivalents of the column profiling and preprocessing queries."""

from moodmill.queries.datasets_sql import (
    PROMPT_LABEL_EXPR,
    RATED_REVIEWS_CTE,
    finite_or_null,
    null_if_blank,
)

_TARGET_VALUES = " UNION ALL ".join(
    f"SELECT '{table}.{column}' AS target, {column}::VARCHAR AS class_value FROM {table}"
    for table, column in (
        ("reviews", "score"),
        ("messages", "label"),
        ("specimens", "species"),
    )
)
CLASS_BALANCE = f"""
WITH counts AS (SELECT *, count(*) AS n_rows FROM ({_TARGET_VALUES}) WHERE class_value IS NOT NULL GROUP BY ALL)
SELECT *, 100 * n_rows / sum(n_rows) OVER own AS "percent",
       row_number() OVER (PARTITION BY target ORDER BY n_rows DESC, class_value) = 1 AS is_majority,
       min(n_rows) OVER own / max(n_rows) OVER own AS imbalance_ratio,
       100 * min(n_rows) OVER own / sum(n_rows) OVER own < 0.4 AS unbalanced
FROM counts WINDOW own AS (PARTITION BY target)
"""

_UNPIVOTED_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, cell.type, {null_if_blank("cell.text")} AS text
    FROM (UNPIVOT (SELECT {{'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}} AS "\\0" FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE cell)"""
    for table in ("reviews", "messages", "specimens")
)
COLUMN_ROLES = f"""
SELECT table_name, column_name, CASE WHEN type = 'VARCHAR' THEN count(DISTINCT text) END AS n_distinct,
       CASE WHEN column_name IN ('score', 'label') THEN 'target'
            WHEN type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'numeric'
            WHEN n_distinct <= 50 THEN 'categorical' WHEN n_distinct > 50 THEN 'text' ELSE 'other' END AS role
FROM ({_UNPIVOTED_COLUMNS}) WHERE table_name != 'specimens' AND column_name NOT IN ('row_id', 'message_id')
GROUP BY table_name, column_name, type
"""

MISSING_VALUE_COUNTS = f"""
SELECT table_name, column_name, count(*) AS n_rows,
       count(*) FILTER (text IS NULL OR (type = 'DOUBLE' AND NOT isfinite(TRY_CAST(text AS DOUBLE)))) AS n_missing
FROM ({_UNPIVOTED_COLUMNS}) GROUP BY ALL
"""

SENTIMENT_LABELS = f"""
WITH {RATED_REVIEWS_CTE}
SELECT row_id, score, label, {PROMPT_LABEL_EXPR} AS prompt_label,
       (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_code
FROM rated
"""

_HAS_COMPLETE_PROFILE = (
    "age IS NOT NULL AND isfinite(weight) AND isfinite(height) AND isfinite(balance)"
)
COMPLETE_MESSAGES = f"""
SELECT * FROM (
    SELECT message_id, {null_if_blank("body")} AS body, {null_if_blank("channel")} AS channel, {null_if_blank("device")} AS device,
           age, weight, height, balance, verified, {null_if_blank("label")} AS label
    FROM messages)
WHERE channel IS NOT NULL AND device IS NOT NULL AND {_HAS_COMPLETE_PROFILE}
"""

_UNPIVOTED_NUMERICS = " UNION ALL ".join(
    f"SELECT message_id, label, '{column}' AS feature, {finite_or_null(column)} AS x FROM messages"
    for column in ("age", "weight", "height", "balance", "form_version")
)
IMPUTED_NUMERIC_FEATURES = f"""
WITH numbers AS ({_UNPIVOTED_NUMERICS}),
train AS (
    SELECT *, count(*) OVER (PARTITION BY feature, x) AS n FROM numbers WHERE label IS NOT NULL AND x IS NOT NULL),
fitted AS (
    SELECT feature, avg(x) AS mean, median(x) AS median, first(x ORDER BY n DESC, x) AS mode FROM train GROUP BY ALL)
SELECT message_id, feature, x IS NULL AS was_missing, coalesce(x, mean) AS by_mean, coalesce(x, median) AS by_median,
       coalesce(x, mode) AS by_mode
FROM numbers LEFT JOIN fitted USING (feature)
"""

SCALED_NUMERIC_FEATURES = f"""
WITH numbers AS ({_UNPIVOTED_NUMERICS}),
fitted AS (
    SELECT feature, min(x) AS low, max(x) - min(x) AS span, max(abs(x)) AS largest, avg(x) AS mean,
           stddev_pop(x) AS deviation
    FROM numbers WHERE label IS NOT NULL GROUP BY ALL)
SELECT message_id, feature, (x - low) / if(span = 0, 1, span) AS min_max, x / if(largest = 0, 1, largest) AS max_abs,
       if(span = 0, x - low, (x - mean) / deviation) AS standard
FROM numbers LEFT JOIN fitted USING (feature)
"""

L2_NORMALIZED_PROFILES = f"""
SELECT message_id, age / norm AS age, weight / norm AS weight, height / norm AS height, balance / norm AS balance
FROM (
    SELECT *, coalesce(nullif(sqrt(age ** 2 + weight ** 2 + height ** 2 + balance ** 2), 0), 1) AS norm
    FROM messages WHERE {_HAS_COMPLETE_PROFILE})
"""

_UNPIVOTED_CATEGORIES = " UNION ALL ".join(
    f"SELECT message_id, label, '{column}' AS column_name, {null_if_blank(column)} AS value FROM messages"
    for column in ("channel", "device", "district")
)
_CATEGORY_COUNTS_CTES = f"""cells AS ({_UNPIVOTED_CATEGORIES}),
seen AS (
    SELECT column_name, value, count(*) AS n FROM cells WHERE label IS NOT NULL AND value IS NOT NULL GROUP BY ALL)"""
IMPUTED_CATEGORIES = f"""
WITH {_CATEGORY_COUNTS_CTES},
fillers AS (SELECT column_name, first(value ORDER BY n DESC, value) AS filler FROM seen GROUP BY ALL)
SELECT message_id, max(coalesce(value, filler)) FILTER (column_name = 'channel') AS channel,
       max(coalesce(value, filler)) FILTER (column_name = 'device') AS device,
       max(coalesce(value, filler)) FILTER (column_name = 'district') AS district,
       (count(*) - count(value))::INT AS n_missing
FROM cells LEFT JOIN fillers USING (column_name) GROUP BY ALL
"""

ONE_HOT_INDICATORS = f"""
WITH {_CATEGORY_COUNTS_CTES},
indicators AS (
    SELECT column_name, value, column_name || '_' || value AS indicator,
           (row_number() OVER (ORDER BY column_name, value) - 1)::INT AS indicator_index
    FROM seen)
SELECT message_id, column_name, indicator, indicator_index FROM cells LEFT JOIN indicators USING (column_name, value)
"""

ORDINAL_CODES = f"""
WITH every AS (
    SELECT table_name, row_id, {null_if_blank("gender")} AS gender, {null_if_blank("location")} AS location
    FROM (SELECT 'reviews' AS table_name, * FROM reviews
          UNION ALL BY NAME SELECT 'new_reviews' AS table_name, * FROM new_reviews)),
genders AS (
    SELECT gender, row_number() OVER (ORDER BY gender) - 1 AS code FROM every
    WHERE table_name = 'reviews' AND gender IS NOT NULL GROUP BY gender),
locations AS (
    SELECT location, row_number() OVER (ORDER BY location) - 1 AS code FROM every
    WHERE table_name = 'reviews' AND location IS NOT NULL GROUP BY location)
SELECT table_name, row_id, if(gender IS NULL, NULL, coalesce(genders.code, -1))::INT AS gender_code,
       if(location IS NULL, NULL, coalesce(locations.code, -1))::INT AS location_code
FROM every LEFT JOIN genders USING (gender) LEFT JOIN locations USING (location)
"""
