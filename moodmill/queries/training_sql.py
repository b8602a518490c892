"""DuckDB SQL for scoring new reviews with the saved naive Bayes model."""

from moodmill.queries.models_sql import naive_bayes_ctes

NEW_REVIEW_PREDICTIONS = (
    f"WITH {naive_bayes_ctes('train')} SELECT row_id, label, predicted FROM predictions"
)
