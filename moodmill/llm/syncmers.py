"""Document fingerprinting with closed syncmers (Edgar 2021), using only native column expressions in the JVM.

A k-mer (a substring of `k` code points) is a closed syncmer if its first or last s-mer has the minimum hash of all
its s-mers. Selection depends only on the k-mer itself, so a passage has the same anchors in every text that contains
it, regardless of surrounding edits. About `2 / (k - s + 1)` of all k-mers are selected, and two texts that share
`2k - s - 1` consecutive code points always share an anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

K, S = 24, 5
# Texts are sliced as UTF-32, whose fixed width allows random access without scanning.
CODE_POINT_BYTES = 4
# Long texts are processed in chunks of this many k-mers to bound the size of the hash arrays.
K_MERS_PER_STRETCH = 2**14


def anchors(text: Column | str, k: int = K, s: int = S) -> Column:
    """Return the full text's closed syncmers in order, as structs of `position` (zero-based code point) and `hash`.

    Ties between a boundary s-mer and an inner one go to the boundary. A text with no syncmer (always shorter than
    `2k - s - 1`) gets a single anchor for the whole text at position 0. Null is treated as an empty string.
    """
    if not 0 < s < k - 1:
        raise ValueError("A k-mer needs a run between its edges: 0 < s < k - 1")

    def find_text_anchors(code_points: Column) -> Column:
        def find_chunk_anchors(first: Column) -> Column:
            chunk = _slice_code_points(code_points, first, K_MERS_PER_STRETCH + k - 1)
            offsets = _evaluate_once(
                chunk,
                lambda chunk_bytes: _evaluate_once(
                    _kgram_hashes(chunk_bytes, s),
                    partial(_closed_syncmer_positions, width=k - s + 1),
                ),
            )
            return F.transform(
                offsets,
                lambda offset: _make_anchor(
                    first + offset, _slice_code_points(code_points, first + offset, k)
                ),
            )

        last_kmer_start = (F.length(code_points) / CODE_POINT_BYTES).cast("int") - k
        syncmers = F.flatten(
            F.transform(
                F.sequence(F.lit(0), last_kmer_start, F.lit(K_MERS_PER_STRETCH)),
                find_chunk_anchors,
            )
        )
        return _evaluate_once(
            F.when(last_kmer_start >= 0, syncmers),
            lambda selected: F.when(F.size(selected) > 0, selected).otherwise(
                F.array(_make_anchor(F.lit(0), code_points))
            ),
        )

    return _evaluate_once(
        F.encode(F.make_valid_utf8(F.coalesce(text, F.lit(""))), "UTF-32"),
        find_text_anchors,
    )


def fingerprint(text: Column | str, k: int = K, s: int = S) -> Column:
    """Return the distinct hashes of the text's `anchors` in ascending order. Deterministic, never null or empty."""
    return F.sort_array(F.array_distinct(anchors(text, k, s)["hash"]))


def as_hex(hashes: Column | str) -> Column:
    """Format a fingerprint as a string with eight hexadecimal digits per hash."""
    hex_strings = F.transform(
        hashes, lambda value: F.lpad(F.hex(value.bitwiseAND(F.lit(2**32 - 1))), 8, "0")
    )
    return F.lower(F.array_join(hex_strings, ""))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1, or null if either is null."""
    intersection_size = F.array_size(F.array_intersect(first, second))
    return _evaluate_once(
        intersection_size,
        lambda n_shared: n_shared
        / (F.array_size(first) + F.array_size(second) - n_shared),
    )


def matching_positions(first: Column | str, second: Column | str) -> Column:
    """Match two texts' `anchors` by hash, returning structs of `position` and `other_position` sorted by position.

    A repeated hash is matched once, pairing its last occurrence in the first text with its first in the second.
    Matches with the same `other_position - position` belong to one passage, shifted by that offset.
    """

    def tag_with_side(text_anchors: Column | str, side: int) -> Column:
        return F.transform(
            text_anchors,
            lambda anchor: F.struct(anchor["hash"], F.lit(side), anchor["position"]),
        )

    def match_adjacent(anchor: Column, next_anchor: Column) -> Column:
        pair = F.struct(
            anchor["position"].alias("position"),
            next_anchor["position"].alias("other_position"),
        )
        return F.when(
            (anchor["hash"] == next_anchor["hash"])
            & (anchor["side"] < next_anchor["side"]),
            pair,
        )

    sorted_anchors = F.sort_array(
        F.concat(tag_with_side(first, 0), tag_with_side(second, 1))
    )
    sorted_anchors = sorted_anchors.cast(
        "array<struct<hash: int, side: int, position: int>>"
    )
    return F.sort_array(
        F.array_compact(
            _evaluate_once(
                sorted_anchors,
                lambda merged: F.zip_with(
                    merged, _drop_first(merged, 1), match_adjacent
                ),
            )
        )
    )


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. If inlined, it would be recomputed for every array element."""
    return F.transform(F.array(value), lambda computed: body(computed))[0]


def _slice_code_points(code_points: Column, position: Column, length: int) -> Column:
    return F.substring(
        code_points, position * CODE_POINT_BYTES + 1, length * CODE_POINT_BYTES
    )


def _make_anchor(position: Column, code_points: Column) -> Column:
    return F.struct(position.alias("position"), F.hash(code_points).alias("hash"))


def _kgram_hashes(code_points: Column, length: int) -> Column:
    """Return the hash of every substring of `length` code points, in order."""
    n_bytes = length * CODE_POINT_BYTES
    byte_starts = F.sequence(
        F.lit(1), F.length(code_points) - n_bytes + 1, F.lit(CODE_POINT_BYTES)
    )
    return F.transform(
        byte_starts, lambda start: F.hash(F.substring(code_points, start, n_bytes))
    )


def _drop_first(values: Column, n_skipped: int) -> Column:
    return F.slice(values, n_skipped + 1, F.size(values))


def _closed_syncmer_positions(hashes: Column, width: int) -> Column:
    """Return the start of each window of `width` hashes whose first or last element is the minimum.

    The smaller boundary hash is compared with the inner hashes two at a time. Most windows short-circuit on the first
    or second comparison, so the cost barely grows with `width`.
    """

    def pairwise_min(offset: int) -> Column:
        return F.zip_with(
            hashes,
            _drop_first(hashes, offset),
            lambda left, right: F.least(left, right),
        )

    pair_offset = min(width - 3, 1)
    inner_starts = sorted({*range(1, width - 2, 2), width - 2 - pair_offset})

    def find_positions(pair_mins: Column) -> Column:
        def index_if_minimum(boundary_min: Column, index: Column) -> Column:
            conditions = [
                boundary_min <= pair_mins[index + start] for start in inner_starts
            ]
            return F.when(
                reduce(lambda acc, condition: condition & acc, conditions), index
            )

        boundary_mins = F.slice(
            pairwise_min(width - 1), 1, F.size(hashes) - (width - 1)
        )
        return F.array_compact(F.transform(boundary_mins, index_if_minimum))

    return _evaluate_once(pairwise_min(pair_offset), find_positions)
