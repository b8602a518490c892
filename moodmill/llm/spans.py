"""Labelled text spans, as returned by the PII and secret scanners."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from moodmill.llm.texts import decode, encode_utf8, make_text_udf

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """A labelled range of zero-based code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def drop_contained_spans(spans: Iterable[Span], others: Iterable[Span]) -> list[Span]:
    """Return the `spans` that are not fully contained in any span in `others`."""
    intervals = sorted((other.start, other.end) for other in others)
    starts = [start for start, _ in intervals]
    max_ends = [0, *accumulate((end for _, end in intervals), max)]
    return [
        span for span in spans if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with a `<KIND>` placeholder. Overlapping spans are merged and use the first span's kind.

    Null text stays null, and null spans leave the text unchanged.
    """

    def redact_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        redacted = [
            _redact_text(decode(raw), row_spans or [])
            for raw, row_spans in zip(encode_utf8(texts), span_lists.to_pylist())
        ]
        return pa.array(
            redacted, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )

    return make_text_udf(redact_spans, "string")(text, spans)


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
