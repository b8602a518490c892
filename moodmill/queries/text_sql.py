"""DuckDB SQL for the text queries that do not require stemming."""

from moodmill.functions.text import SPACE_CHAR_CLASS, WORD_CHAR_CLASS
from moodmill.queries.datasets_sql import LABEL_EXPR, lower

_SOURCE_QUERIES = {
    "train": "row_id, score, content FROM reviews WHERE score BETWEEN 1 AND 5",
    "every": "row_id, score, content FROM reviews",
    "new": "row_id, score, content FROM new_reviews",
    "synthetic": (
        "row_number() OVER (ORDER BY review_id) AS row_id, score, content "
        "FROM synthetic_reviews WHERE score BETWEEN 1 AND 5"
    ),
}


def _clean_text_expr(text: str) -> str:
    cleaned = lower(f"coalesce({text}, '')")
    for pattern in (
        f"http[^{SPACE_CHAR_CLASS}]+",
        f"@[{WORD_CHAR_CLASS}]+",
        r"\p{Nd}",
        f"[^{WORD_CHAR_CLASS}{SPACE_CHAR_CLASS}]",
    ):
        cleaned = f"regexp_replace({cleaned}, '{pattern}', '', 'g')"
    return cleaned


def _token_ctes(*sources: str) -> str:
    """Build the `documents` and `tokens` (one row per token) CTEs for the given sources."""
    documents_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS source, {_SOURCE_QUERIES[name]}" for name in sources
    )
    return rf"""
documents AS (SELECT *, {LABEL_EXPR} AS label FROM ({documents_sql})),
word_lists AS (
    SELECT source, row_id, flatten([
        if(w IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'), [w[:3], w[4:]], [w])
        FOR w IN regexp_split_to_array({_clean_text_expr("content")}, '[{SPACE_CHAR_CLASS}]+')]) AS words
    FROM documents),
tokens AS (
    SELECT source, row_id, place, coalesce(lemma, word) AS token
    FROM (SELECT source, row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM word_lists)
    ANTI JOIN stop_words USING (word) LEFT JOIN lemmas ON form = word
    WHERE regexp_full_match(word, '\pL+'))"""


def vectors(*sources: str) -> str:
    """Build the token CTEs plus `counts`, `vocabulary` and TF-IDF `vectors`, fitting on all sources except `new`."""
    return f"""{_token_ctes(*sources)},
counts AS (
    SELECT source, row_id, term, count(*) AS n FROM (
        SELECT source, row_id, unnest([token, token || ' ' || following]) AS term FROM (
            SELECT *, lead(token) OVER (PARTITION BY source, row_id ORDER BY place) AS following
            FROM tokens WHERE length(token) > 1))
    WHERE term IS NOT NULL GROUP BY ALL),
n_train AS (SELECT count(*) FROM documents WHERE source != 'new'),
vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, df, total_count,
           ln((1 + (FROM n_train)) / (1 + df)) + 1 AS idf
    FROM (SELECT term, count(*) AS df, sum(n)::BIGINT AS total_count FROM counts WHERE source != 'new' GROUP BY ALL
          HAVING df >= 3 AND 10 * df <= 9 * (FROM n_train) ORDER BY total_count DESC, term LIMIT 10000)),
vectors AS (
    SELECT source, row_id, term, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY source, row_id)) AS weight
    FROM (SELECT *, (1 + ln(n)) * idf AS raw FROM counts JOIN vocabulary USING (term)))"""


LEMMATISED_REVIEWS = f"""
WITH {_token_ctes("every")}
SELECT row_id, coalesce(string_agg(token, ' ' ORDER BY place), '') AS simplified, count(token)::INT AS n_tokens
FROM documents LEFT JOIN tokens USING (row_id) GROUP BY ALL
"""

VOCABULARY = f"WITH {vectors('train')} SELECT * FROM vocabulary"

TFIDF_VECTORS = (
    f"WITH {vectors('train')} SELECT row_id, term, term_index, weight FROM vectors"
)

NEW_REVIEW_TERM_COUNTS = f"""
WITH {vectors("train", "new")}
SELECT row_id, term, term_index, n AS term_count FROM counts JOIN vocabulary USING (term) WHERE source = 'new'
"""
