"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

The corpus and benchmark are normalized the same way: A-Z is lowercased, and a word is a run of ASCII letters, digits
and non-ASCII characters. The automaton contains every *window* (word n-gram) of every benchmark item, so a single pass
over a text finds all matches regardless of the number of windows. Matches are mapped back to original text offsets.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.arrays import (
    lengths_to_offsets,
    pack_pairs,
    concat_ranges,
    sorted_distinct,
    unpack_pairs,
    to_list_array,
)
from moodmill.execution import broadcasting, checkpoint, union_all
from moodmill.functions.hashing import fingerprint
from moodmill.functions.literals import named, unique_column_name
from moodmill.llm.texts import TextBatch, Words, make_normalization_table, make_text_udf
from moodmill.operators.lookup import size_aware_join

NORMALIZATION_TABLE = make_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
WINDOWS_PER_CHUNK = 256
# The automaton uses up to about 50 bytes of memory per byte of window text.
MAX_WINDOW_BYTES = 2**22
PASSAGE_FIELDS = ("start", "end", "first_word", "n_words")
PASSAGES_TYPE = f"array<struct<{', '.join(f'{name}: int' for name in PASSAGE_FIELDS)}>>"


def with_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    output: str = "overlap",
    window_words: int = WINDOW_WORDS,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Add or replace the struct column `output`, which describes each text's overlap with the benchmark.

    * `n_words`: the word count of the text, or 0 for null text.
    * `passages`: the maximal runs of words covered by matching windows, with `start` and `end` as code point offsets
      into the original text (end exclusive), `first_word` and `n_words`.
    * `items`: the distinct keys, as sorted strings, of the items with a matching window in the text.

    Each column in `item_texts`, such as a question and its answer, is split into windows separately. A value with
    fewer than `window_words` words forms a single window; a value that is null or has no words produces none.
    Duplicate items count once, and an item with a null key contributes to `passages` but not to `items`. Every
    document is scanned in full and retained, including duplicates.

    The benchmark's size is checked before it is collected to the driver. If its windows exceed `max_window_bytes`,
    even because of a single very long item, it is split into partitions that are matched in separate scans, with the
    same result. Only the matches are checkpointed between scans, never the document texts.
    """
    items = benchmark.select(
        F.col(item_key).cast("string").alias("key"),
        F.explode(F.array(*item_texts)).alias("text"),
    )
    *earlier_partitions, last_partition = _partition_chunks(
        checkpoint(_chunk_items(items, window_words)), window_words, max_window_bytes
    )
    overlap_col = unique_column_name(documents.columns, output)
    documents = _with_matches(
        documents, text, earlier_partitions, window_words, overlap_col
    )
    index = documents.sparkSession.sparkContext.broadcast(
        _build_index(last_partition.toArrow(), window_words)
    )
    overlap = _scan_text(
        index, text, F.coalesce(F.col(overlap_col)["passages"], F.array())
    )
    all_items = F.sort_array(
        F.array_union(
            F.coalesce(F.col(overlap_col)["items"], F.array()), overlap["items"]
        )
    )
    documents = documents.withColumn(
        overlap_col,
        overlap.withField("items", all_items) if earlier_partitions else overlap,
    )
    return (
        documents
        if overlap_col == output
        else documents.drop(output).withColumnRenamed(overlap_col, output)
    )


def count_matched_words(overlap: Column) -> Column:
    """Count the words covered by matching benchmark windows."""
    return F.aggregate(
        overlap["passages"]["n_words"], F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )


def is_contaminated(overlap: Column, one_word_in: int = 20) -> Column:
    """Check whether the text has matches that cover at least `1 / one_word_in` of its words."""
    return (count_matched_words(overlap) > 0) & (
        one_word_in * count_matched_words(overlap) >= overlap["n_words"]
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, one_word_in: int = 20, **options
) -> DataFrame:
    """Drop contaminated rows and return the rest unchanged. `options` are passed to `with_benchmark_overlap`."""
    overlap_col = unique_column_name(documents.columns, "overlap")
    scanned_df = with_benchmark_overlap(
        documents, benchmark, output=overlap_col, **options
    )
    return scanned_df.filter(~is_contaminated(F.col(overlap_col), one_word_in)).drop(
        overlap_col
    )


def _chunk_items(items: DataFrame, window_words: int) -> DataFrame:
    """Split items into deduplicated, overlapping chunks that together contain the same windows."""
    last_window_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    chunk = F.slice("words", F.col("first"), WINDOWS_PER_CHUNK + window_words - 1)
    return (
        items.select(
            "key", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words")
        )
        .filter("size(words) > 0")
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(1), last_window_start, F.lit(WINDOWS_PER_CHUNK))
            ),
        )
        .select("key", F.array_join(chunk, " ").alias("text"))
        .distinct()
    )


def _partition_chunks(
    chunks_df: DataFrame, window_words: int, max_window_bytes: int
) -> Iterator[DataFrame]:
    """Hash-partition the chunks so that each partition, excluding its largest chunk, fits in `max_window_bytes`."""
    window_bytes = window_words * (F.octet_length("text").cast("bigint") + 2)
    chunk_hash, n_partitions = F.xxhash64("key", "text"), 1
    while True:
        grouped = chunks_df.groupBy(F.pmod(chunk_hash, F.lit(n_partitions)))
        (largest_size,) = (
            grouped.agg((F.sum(window_bytes) - F.max(window_bytes)).alias("size"))
            .agg(F.max("size"))
            .first()
        )
        if (largest_size or 0) <= max_window_bytes:
            return (
                chunks_df.filter(
                    F.pmod(chunk_hash, F.lit(n_partitions)) == partition_id
                )
                for partition_id in range(n_partitions)
            )
        n_partitions = math.ceil(n_partitions * largest_size / max_window_bytes)


def _with_matches(
    documents: DataFrame,
    text: str,
    partitions: Sequence[DataFrame],
    window_words: int,
    name: str,
) -> DataFrame:
    """Add the struct column `name` with the unmerged `passages` and `items` from all `partitions`; null if no match."""
    if not partitions:
        return documents.withColumn(
            name,
            F.lit(None).cast(
                f"struct<passages: {PASSAGES_TYPE}, items: array<string>>"
            ),
        )

    def find_matches(partition_df: DataFrame) -> DataFrame:
        with broadcasting(
            documents.sparkSession, _build_index(partition_df.toArrow(), window_words)
        ) as index:
            overlap = _scan_text(index, text, F.array().cast(PASSAGES_TYPE))
            nonempty_overlap = F.inline(
                F.filter(F.array(overlap), lambda x: F.size(x["passages"]) > 0)
            )
            return checkpoint(
                documents.select(
                    fingerprint(text).alias("digest"), nonempty_overlap
                ).distinct()
            )

    collected_matches = F.struct(
        *(
            F.flatten(F.collect_list(field)).alias(field)
            for field in ("passages", "items")
        )
    )
    matches_df = (
        union_all(map(find_matches, partitions))
        .groupBy("digest")
        .agg(collected_matches.alias("findings"))
    )
    row_struct = F.struct(*map(named, documents.columns))
    keyed_df = documents.select(
        row_struct.alias("row"),
        fingerprint(text).alias("digest"),
        F.spark_partition_id().alias("split"),
    )
    return size_aware_join(keyed_df, matches_df, "digest", ["split"]).select(
        "row.*", F.col("findings").alias(name)
    )


def _build_index(items: pa.Table, window_words: int) -> dict:
    """Build an automaton that yields window IDs, plus lookup arrays for each window's length and items."""
    words = Words.of(TextBatch.of(items["text"].combine_chunks()), NORMALIZATION_TABLE)
    keys = items["key"].to_pylist()
    key_to_id = {key: item_id for item_id, key in enumerate(sorted(set(keys) - {None}))}
    padded_text = _to_padded_text(words)
    keys_by_window = defaultdict(set)
    word_starts, word_stops = words.windows(window_words)
    for row_index, start, end in zip(
        words.owners(word_starts), words.bounds[word_starts], words.bounds[word_stops]
    ):
        keys_by_window[padded_text[start : end + 1]].add(keys[row_index])

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for window_id, window in enumerate(keys_by_window):
        automaton.add_word(window, window_id)
    automaton.make_automaton()
    item_id_lists = [
        [key_to_id[key] for key in window_keys - {None}]
        for window_keys in keys_by_window.values()
    ]
    return {
        "automaton": automaton,
        "window_lengths": np.array(
            [window.count(" ") - 1 for window in keys_by_window], dtype=np.int64
        ),
        "item_offsets": lengths_to_offsets(
            np.array([len(item_ids) for item_ids in item_id_lists], dtype=np.int64)
        ),
        "item_numbers": np.fromiter(chain.from_iterable(item_id_lists), np.int64),
        "item_keys": pa.array(list(key_to_id), pa.string()),
    }


def _to_padded_text(words: Words) -> str:
    """Decode to one character per byte, with a space on both sides of every word so that only whole words match."""
    return " " + words.joined.decode("latin-1")


def _scan_text(index: Broadcast, text: str, prior_passages: Column) -> Column:
    def find_benchmark_windows(texts: pa.Array, prior: pa.Array) -> pa.Array:
        batch = TextBatch.of(texts)
        words = Words.of(batch, NORMALIZATION_TABLE)
        word_starts, word_stops, window_ids = _find_window_matches(index.value, words)
        items = _collect_matched_items(
            index.value, words.owners(word_starts), window_ids, len(texts)
        )

        _, _, prior_starts, prior_lengths = (
            field.to_numpy() for field in prior.flatten().flatten()
        )
        prior_starts = prior_starts + np.repeat(
            words.offsets[:-1], prior.value_lengths().to_numpy()
        )
        word_starts = np.append(word_starts, prior_starts)
        word_stops = np.append(word_stops, prior_starts + prior_lengths)
        fields = [
            np.diff(words.offsets),
            _merge_passages(batch, words, word_starts, word_stops),
            items,
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "passages", "items"])

    result_type = (
        f"struct<n_words: bigint, passages: {PASSAGES_TYPE}, items: array<string>>"
    )
    return make_text_udf(find_benchmark_windows, result_type)(text, prior_passages)


def _find_window_matches(
    index: dict, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word index, exclusive stop word index and window ID of each match within a single text."""
    matches = (
        index["automaton"].iter(_to_padded_text(words))
        if len(index["window_lengths"])
        else ()
    )
    end_offsets, window_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    word_stops = words.bounds.searchsorted(end_offsets)
    word_starts = word_stops - index["window_lengths"][window_ids]
    in_same_text = words.owners(word_starts) == words.owners(word_stops - 1)
    return word_starts[in_same_text], word_stops[in_same_text], window_ids[in_same_text]


def _collect_matched_items(
    index: dict, row_indices: np.ndarray, window_ids: np.ndarray, n_texts: int
) -> pa.Array:
    row_indices, window_ids = unpack_pairs(
        sorted_distinct(pack_pairs(row_indices, window_ids))
    )
    starts = index["item_offsets"][window_ids]
    counts = index["item_offsets"][window_ids + 1] - starts
    pairs = pack_pairs(
        np.repeat(row_indices, counts),
        index["item_numbers"][concat_ranges(starts, counts)],
    )
    row_indices, items = unpack_pairs(sorted_distinct(pairs))
    return to_list_array(
        row_indices.searchsorted(np.arange(n_texts + 1)), index["item_keys"].take(items)
    )


def _merge_passages(
    batch: TextBatch, words: Words, word_starts: np.ndarray, word_stops: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent word ranges into passages for each text."""
    word_starts = np.sort(word_starts)
    word_stops = np.sort(word_stops)
    row_indices = words.owners(word_starts)
    is_boundary = np.ones(len(word_starts) + 1, dtype=bool)
    is_boundary[1:-1] = (word_starts[1:] > word_stops[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    row_indices = row_indices[is_boundary[:-1]]
    word_starts = word_starts[is_boundary[:-1]]
    word_stops = word_stops[is_boundary[1:]]
    start, end = batch.code_points_before(
        row_indices,
        np.array([words.origins[word_starts], words.original_ends(word_stops - 1)]),
    )
    passages = pa.StructArray.from_arrays(
        [
            start,
            end,
            word_starts - words.offsets[row_indices],
            word_stops - word_starts,
        ],
        PASSAGE_FIELDS,
    )
    return to_list_array(
        row_indices.searchsorted(np.arange(len(words.offsets))), passages
    )
