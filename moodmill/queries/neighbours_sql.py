"""DuckDB queries for brute-force nearest-neighbour search, which is only feasible on small tables."""

from moodmill.queries.datasets_sql import COMPLETE_SPECIMENS_CTE
from moodmill.queries.text_sql import vectors

DISTANCE_EXPR = """round(if(p = 1, list_sum([abs(pair[1] - pair[2]) FOR pair IN list_zip(q.vector, c.vector)]),
                       list_distance(q.vector, c.vector)), 9)"""


def knn_vote_sql(neighbours: str, group_keys: str) -> str:
    """Build SQL for each group's `predicted` label and `probability` from `weights`, `distance` and `voter` columns."""
    return f"""
    SELECT {group_keys}, first(voter ORDER BY round(total, 9) DESC, voter) AS predicted,
           first(total ORDER BY round(total, 9) DESC, voter) / sum(total) AS probability
    FROM (
        SELECT {group_keys}, voter,
               sum(CASE WHEN weights = 'uniform' THEN 1 WHEN nearest = 0 THEN (distance = 0)::INT
                        ELSE 1 / distance END) AS total
        FROM (SELECT *, min(distance) OVER (PARTITION BY {group_keys}) AS nearest FROM {neighbours}) GROUP BY ALL)
    GROUP BY ALL"""


DENSE_NEIGHBOURS = f"""
WITH points AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64)
SELECT vec_id, p, row_number() OVER (PARTITION BY vec_id, p ORDER BY distance, neighbour_id)::INT AS place,
       neighbour_id, distance
FROM (SELECT q.vec_id, p, c.vec_id AS neighbour_id, {DISTANCE_EXPR} AS distance
      FROM points q JOIN points c ON q.vec_id != c.vec_id, (VALUES (1), (2)) orders (p))
QUALIFY place <= 3
"""

_DOT_PRODUCT_CTES = f"""{vectors("train", "new")},
shared AS (
    SELECT q.row_id, c.row_id AS neighbour_row_id, sum(q.weight * c.weight) AS product,
           sum(least(q.weight, c.weight)) AS overlap
    FROM vectors q JOIN vectors c USING (term_index) WHERE q.source = 'new' AND c.source = 'train' GROUP BY ALL),
masses AS (
    SELECT source, row_id, label, coalesce(sum(weight), 0) AS mass
    FROM documents LEFT JOIN vectors USING (source, row_id) GROUP BY ALL),
pairs AS (
    SELECT * FROM (
        SELECT q.row_id, c.row_id AS neighbour_row_id, c.label AS voter, q.mass AS query_mass, c.mass
        FROM masses q, masses c WHERE q.source = 'new' AND c.source = 'train')
    LEFT JOIN shared USING (row_id, neighbour_row_id))"""

SIMILAR_REVIEWS = f"""
WITH {_DOT_PRODUCT_CTES}
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY squared_distance, neighbour_row_id)::INT AS place,
       neighbour_row_id, squared_distance
FROM (SELECT *, abs(round(2 - 2 * coalesce(product, 0), 9)) AS squared_distance
      FROM pairs WHERE query_mass > 0 AND mass > 0)
QUALIFY place <= 3
"""

KNN_REVIEW_PREDICTIONS = f"""
WITH {_DOT_PRODUCT_CTES},
nearest AS (
    SELECT row_id, voter, abs(round(query_mass + mass - 2 * coalesce(overlap, 0), 9)) AS distance FROM pairs
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_row_id) <= 3),
voters AS (SELECT *, unnest(['uniform', 'distance']) AS weights FROM nearest)
SELECT row_id, min(distance) AS nearest_distance, max(predicted) FILTER (weights = 'uniform') AS by_uniform,
       max(predicted) FILTER (weights = 'distance') AS by_distance
FROM ({knn_vote_sql("voters", "row_id, weights")}) JOIN nearest USING (row_id) GROUP BY ALL
"""

KNN_SPECIMEN_PREDICTIONS = f"""
WITH {COMPLETE_SPECIMENS_CTE},
voters AS (
    SELECT q.id AS specimen_id, 'distance' AS weights, c.label AS voter,
           round(list_distance(q.vector, c.vector), 9) AS distance
    FROM measured q, measured c WHERE q.label IS NULL AND c.label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY distance, c.id) <= 3)
SELECT specimen_id, predicted AS predicted_value, probability
FROM specimens LEFT JOIN ({knn_vote_sql("voters", "specimen_id")}) USING (specimen_id) WHERE species IS NULL
"""
