"""DuckDB queries for the closed-form models and their grid searches."""

from moodmill.queries.datasets_sql import COMPLETE_SPECIMENS_CTE, summary_metrics_sql
from moodmill.queries.neighbours_sql import DISTANCE_EXPR, knn_vote_sql
from moodmill.queries.sampling_sql import stratified_fold_expr
from moodmill.queries.text_sql import vectors

_SINGLE_FIT_CTES = """
members AS (SELECT source, row_id, label, (source = 'new')::INT AS fold FROM documents),
fits AS (SELECT 1 AS fold, 1.0::DOUBLE AS alpha, true AS fit_prior)"""
_GRID_FIT_CTES = f"""
members AS (SELECT source, row_id, label, {stratified_fold_expr("row_id")} AS fold FROM documents),
fits AS (
    FROM (SELECT DISTINCT fold FROM members), (SELECT unnest([0.01, 0.1, 0.5, 1.0])::DOUBLE AS alpha),
         (SELECT unnest([true, false]) AS fit_prior))"""
# For each row of `fits`, train on the `members` in the other folds and predict the held-out fold.
_NAIVE_BAYES_CTES = """
priors AS (
    SELECT fits.*, label AS class,
           ln(if(fit_prior, count(*) / sum(count(*)) OVER own, 1 / count(*) OVER own)) AS log_prior
    FROM fits JOIN members ON members.fold != fits.fold GROUP BY fits.fold, alpha, fit_prior, label
    WINDOW own AS (PARTITION BY fits.fold, alpha, fit_prior)),
sums AS (
    SELECT held_out.fold, label AS class, term, sum(weight) AS total
    FROM vectors JOIN members USING (source, row_id)
    JOIN (SELECT DISTINCT fold FROM fits) held_out ON members.fold != held_out.fold GROUP BY ALL),
model AS (
    SELECT *, ln(smoothed / sum(smoothed) OVER (PARTITION BY fold, alpha, fit_prior, class)) AS log_likelihood
    FROM (SELECT *, coalesce(total, 0) + alpha AS smoothed
          FROM (SELECT priors.*, term FROM priors, vocabulary) LEFT JOIN sums USING (fold, class, term))),
evidence AS (
    SELECT source, row_id, alpha, fit_prior, class, sum(weight * log_likelihood) AS likelihood
    FROM vectors JOIN members USING (source, row_id) JOIN model USING (fold, term) GROUP BY ALL),
totals AS (
    SELECT *, log_prior + coalesce(likelihood, 0) AS total,
           max(log_prior + coalesce(likelihood, 0)) OVER (PARTITION BY row_id, alpha, fit_prior) AS best
    FROM members JOIN priors USING (fold) LEFT JOIN evidence USING (source, row_id, alpha, fit_prior, class)),
predictions AS (
    SELECT row_id, fold, alpha, fit_prior, label, min(class) FILTER (total = best) AS predicted,
           1 / sum(exp(total - best)) AS probability
    FROM totals GROUP BY ALL)"""


def naive_bayes_ctes(*training_sources: str) -> str:
    """Build CTEs for a naive Bayes `model` trained on `training_sources` and its `predictions` for new reviews."""
    return (
        f"{vectors(*training_sources, 'new')}, {_SINGLE_FIT_CTES}, {_NAIVE_BAYES_CTES}"
    )


def _rank_param_grid_sql(param_columns: str, tie_break: str) -> str:
    return f"""
SELECT *, row_number() OVER (ORDER BY round(f1_macro, 9) DESC, {tie_break})::INT AS place FROM (
    SELECT {param_columns}, avg(COLUMNS(* EXCLUDE (fold, {param_columns})))
    FROM ({summary_metrics_sql("predictions", f"fold, {param_columns}")}) GROUP BY ALL)"""


NAIVE_BAYES_PARAMETERS = f"WITH {naive_bayes_ctes('train')} SELECT class AS label, term, log_likelihood, log_prior FROM model"

NAIVE_BAYES_GRID = f"WITH {vectors('train')}, {_GRID_FIT_CTES}, {_NAIVE_BAYES_CTES} {_rank_param_grid_sql('alpha, fit_prior', 'alpha, fit_prior DESC')}"

KNN_GRID = f"""
WITH {COMPLETE_SPECIMENS_CTE},
folded AS (SELECT *, {stratified_fold_expr("id")} AS fold FROM measured WHERE label IS NOT NULL),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY id, p ORDER BY distance, other) AS place FROM (
        SELECT q.id, q.fold, q.label, p, c.id AS other, c.label AS voter, {DISTANCE_EXPR} AS distance
        FROM folded q JOIN folded c ON q.fold != c.fold, (VALUES (1), (2)) orders (p))
    QUALIFY place <= 9),
voters AS (
    FROM nearest JOIN (SELECT unnest([1, 3, 5, 7, 9]) AS k) ON place <= k,
         (SELECT unnest(['uniform', 'distance']) AS weights)),
predictions AS ({knn_vote_sql("voters", "id, fold, label, k, p, weights")})
{_rank_param_grid_sql("k, p, weights", "k, p, weights DESC")}
"""

GAUSSIAN_POSTERIORS = f"""
WITH {COMPLETE_SPECIMENS_CTE},
cells AS (SELECT id, label, unnest(vector) AS x, generate_subscripts(vector, 1) AS axis FROM measured),
widest AS (SELECT var_pop(x) FROM cells WHERE label IS NOT NULL GROUP BY axis ORDER BY 1 DESC LIMIT 1),
fitted AS (
    SELECT label AS class, axis, count(*) AS n, avg(x) AS mean, var_pop(x) + 1e-9 * (FROM widest) AS variance
    FROM cells WHERE label IS NOT NULL GROUP BY label, axis),
totals AS (
    SELECT id, class, ln(max(n)) - sum(ln(2 * pi() * variance) + (x - mean) ** 2 / variance) / 2 AS total
    FROM cells JOIN fitted USING (axis) WHERE label IS NULL GROUP BY ALL)
SELECT id AS specimen_id, min(class) FILTER (total = best) AS predicted, 1 / sum(exp(total - best)) AS probability
FROM (SELECT *, max(total) OVER (PARTITION BY id) AS best FROM totals) GROUP BY ALL
"""
