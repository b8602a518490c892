"""Derive sentiment labels from star ratings and free-text LLM responses."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.functions.text import trim


class SentimentLabels(NamedTuple):
    negative: str
    neutral: str
    positive: str


# Label names used by trained models and in prompts, respectively.
MODEL_LABELS = SentimentLabels("negativo", "neutro", "positivo")
PROMPT_LABELS = SentimentLabels("negative", "neutral", "positive")


def is_valid_rating(score_col: str = "score") -> Column:
    """Check whether the score is a star rating from 1 to 5."""
    return F.col(score_col).isin(1, 2, 3, 4, 5)


def sentiment(
    score_col: str = "score", names: SentimentLabels = MODEL_LABELS
) -> Column:
    """Map a star rating to a label: negative for 1-2, neutral for 3, positive for 4-5, otherwise null."""
    rating = F.col(score_col)
    return (
        F.when(rating.isin(1, 2), names.negative)
        .when(rating == 3, names.neutral)
        .when(rating.isin(4, 5), names.positive)
    )


def parse_answer(answer_col: str = "answer") -> dict[str, Column]:
    """Parse a model response into `raw_answer`, `predicted` and `invalid` columns.

    Labels are matched as substrings, in order of precedence: positive, negative, neutral. A response that is null
    or contains no label is flagged as invalid and defaults to neutral.
    """
    raw_answer = F.lower(trim(answer_col))
    negative, neutral, positive = PROMPT_LABELS
    label = F.coalesce(
        *(
            F.when(raw_answer.contains(name), name)
            for name in (positive, negative, neutral)
        )
    )
    return {
        "raw_answer": raw_answer,
        "predicted": F.coalesce(label, F.lit(neutral)),
        "invalid": label.isNull(),
    }
