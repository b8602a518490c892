"""Detect credentials using regex patterns for known formats and a randomness score for all other keys.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are trained on labelled
samples. Every long run of identifier characters is scored by its log-likelihood ratio under the two models.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.arrays import lengths_to_offsets, concat_ranges, segment_sums
from moodmill.llm.saving import load_arrays, save_arrays
from moodmill.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE, Span, drop_contained_spans
from moodmill.llm.texts import decode, encode_utf8, slice_texts, make_text_udf

KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
# Two extra symbols represent out-of-alphabet bytes and start-of-string padding.
OTHER, BEFORE_START, N_SYMBOLS = range(len(KEY_CHARACTERS), len(KEY_CHARACTERS) + 3)
SYMBOL_TABLE = bytes(
    KEY_CHARACTERS.index(chr(byte)) if chr(byte) in KEY_CHARACTERS else OTHER
    for byte in range(256)
)
MARKOV_ORDER = 2
# Maximum weight of a context's own counts when interpolating with the lower-order estimate. A context seen
# `HALF_TRUST_COUNT` times gets half of this weight.
MOST_TRUST, HALF_TRUST_COUNT = 0.7, 30
# A string drawn from the ordinary model reaches this threshold with probability below exp(-MIN_LOG_RATIO).
MIN_LOG_RATIO = 12.0

ASSIGNMENT_KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
MIN_ASSIGNED_VALUE_LENGTH = 6
KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
MIN_KEY_PATTERN_LENGTH = 20
PATTERN_KINDS = ("assign", *KEY_PATTERNS)
KINDS = (*PATTERN_KINDS, "random")


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector backed by a log-likelihood ratio (random vs. ordinary) for each context and next symbol."""

    log_ratios: Broadcast

    @classmethod
    def fit(
        cls, samples: DataFrame, sample: str = "sample", is_random: str = "is_random"
    ) -> SecretScanner:
        """Fit the models on the transition counts of all labelled samples, including duplicates and skipping nulls.

        Unless both classes are present, all likelihood ratios are 1 and only the regex patterns detect secrets.
        """
        labelled_df = samples.select(
            F.col(sample).alias("sample"), F.col(is_random).cast("int").alias("kind")
        ).dropna()
        partial_counts_df = labelled_df.mapInArrow(
            _count_transitions, "cell bigint, n bigint"
        )
        total_counts = (
            partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((2, *[N_SYMBOLS] * (MARKOV_ORDER + 1)))
        counts.reshape(-1)[total_counts["cell"].to_numpy()] = total_counts[
            "n"
        ].to_numpy()
        ordinary, random = counts
        log_ratios = np.log(
            _smoothed_probabilities(random) / _smoothed_probabilities(ordinary)
        ) * (ordinary.any() and random.any())
        return cls(samples.sparkSession.sparkContext.broadcast(log_ratios.ravel()))

    def randomness(self, word: Column | str) -> Column:
        """Return the log-likelihood ratio, which is positive for random-looking strings and 0 for null or empty."""

        def score_randomness(words: pa.Array) -> pa.Array:
            return pa.array(self._log_ratios_of(encode_utf8(words)))

        return make_text_udf(score_randomness, "double")(word)

    def find(
        self,
        text: Column | str,
        min_length: int = 16,
        min_randomness: float = MIN_LOG_RATIO,
    ) -> Column:
        """Return the spans of all secrets in the full text, sorted by start offset and then by `KINDS` order.

        * `assign`: a case-insensitive keyword such as `password` or `token`, followed by `:` or `=` and a value
          of at least six characters.
        * `access`: `AKIA` followed by at least 16 uppercase letters or digits.
        * `hex`: at least 24 lowercase hexadecimal digits.
        * `random`: a run of at least `min_length` `KEY_CHARACTERS` that includes a letter, has a `randomness` of
          at least `min_randomness` and is not contained in another span.

        Null or empty text yields no spans. Pass the result to `spans.redact` to redact the matches.
        """
        run_pattern = re.compile(
            f"[{re.escape(KEY_CHARACTERS)}]{{{min(min_length, MIN_KEY_PATTERN_LENGTH)},}}"
        )
        has_letter = re.compile("[A-Za-z]").search

        def find_secrets(texts: pa.Array) -> pa.Array:
            pattern_spans, candidates = [], []
            for row, raw in enumerate(encode_utf8(texts)):
                content = decode(raw)
                runs = list(run_pattern.finditer(content))
                pattern_spans.append(
                    [*_find_assignments(raw, content), *_find_key_patterns(runs)]
                )
                candidates += [
                    (row, run)
                    for run in runs
                    if len(run[0]) >= min_length and has_letter(run[0])
                ]
            model_spans = [[] for _ in pattern_spans]
            scores = self._log_ratios_of([run[0].encode() for _, run in candidates])
            for row, run in map(
                candidates.__getitem__, np.flatnonzero(scores >= min_randomness)
            ):
                model_spans[row].append(Span("random", *run.span()))
            merged = (
                matched + drop_contained_spans(predicted, matched)
                for matched, predicted in zip(pattern_spans, model_spans)
            )
            return pa.array(
                [sorted(spans, key=_span_sort_key) for spans in merged],
                ARROW_SPANS_TYPE,
            )

        return make_text_udf(find_secrets, SPANS_TYPE)(text)

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, "secrets", {"log_ratios": self.log_ratios.value})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretScanner:
        arrays, _ = load_arrays(spark, path, "secrets")
        return cls(spark.sparkContext.broadcast(arrays["log_ratios"]))

    def _log_ratios_of(self, words: Sequence[bytes]) -> np.ndarray:
        indices, lengths = _transition_indices(words)
        return segment_sums(self.log_ratios.value[indices], lengths_to_offsets(lengths))


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


def _find_assignments(raw: bytes, text: str) -> list[Span]:
    if not any(map(raw.lower().__contains__, ASSIGNMENT_KEYWORDS)):
        return []
    return [
        Span("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH
    ]


def _find_key_patterns(runs: Sequence[re.Match]) -> list[Span]:
    return [
        Span(kind, *match.span())
        for run in runs
        if len(run[0]) >= MIN_KEY_PATTERN_LENGTH
        for kind, pattern in KEY_PATTERNS.items()
        for match in pattern.finditer(run.string, *run.span())
    ]


def _transition_indices(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's flat transition table index, given its `MARKOV_ORDER` predecessors, and the word lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    padding = bytes([BEFORE_START] * MARKOV_ORDER)
    symbols = np.frombuffer(
        b"".join(padding + word.translate(SYMBOL_TABLE) for word in words), np.uint8
    )
    starts = concat_ranges(lengths_to_offsets(lengths + MARKOV_ORDER)[:-1], lengths)
    return (
        np.ravel_multi_index(
            [symbols[starts + offset] for offset in range(MARKOV_ORDER + 1)],
            [N_SYMBOLS] * (MARKOV_ORDER + 1),
        ),
        lengths,
    )


def _count_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table_size = N_SYMBOLS ** (MARKOV_ORDER + 1)
    counts = np.zeros(2 * table_size, dtype=np.int64)
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["sample"])
    ):
        indices, lengths = _transition_indices(encode_utf8(chunk["sample"]))
        np.add.at(
            counts,
            indices + table_size * np.repeat(chunk["kind"].to_numpy() != 0, lengths),
            1,
        )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch([nonzero_indices, counts[nonzero_indices]], ["cell", "n"])


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return P(symbol | context) along the last axis, recursively interpolated with lower-order estimates."""
    if counts.ndim == 0:
        return np.array(1 / N_SYMBOLS)
    totals = counts.sum(axis=-1, keepdims=True)
    weight = (
        (MOST_TRUST if counts.ndim > 1 else 1.0) * totals / (totals + HALF_TRUST_COUNT)
    )
    return weight * counts / np.maximum(totals, 1) + (
        1 - weight
    ) * _smoothed_probabilities(counts.sum(axis=0))
