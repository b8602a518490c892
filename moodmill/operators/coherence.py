"""Topic coherence metrics: UMass (Mimno et al., 2011) and C_V (Röder et al., 2015).

A single scan of the documents counts document and sliding-window co-occurrences, for only the word pairs in the
topic word lists. Each task emits one row per pair, so the shuffle size does not grow with text length, and
windows are never exploded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.arrays import flatten_lists, lengths_to_offsets
from moodmill.execution import checkpoint, parallelism, union_all
from moodmill.operators.topic_corpus import TopicCorpus

TOP_WORDS = 20
WINDOW_SIZE = 110
EPSILON = 1e-12
WHOLE_DOCUMENT_WINDOW = 2**40
LISTS_PER_SCAN = 500
WINDOWS_PER_BATCH = 2048
PAIR_KEYS = ["sentiment", "low", "high"]
COUNT_COLUMNS = ["documents", "all_documents", "windows", "all_windows"]


def filter_known_words(
    word_lists: DataFrame, key: str, corpus: TopicCorpus
) -> DataFrame:
    """For each sentiment and word list, keep the first `TOP_WORDS` distinct `words` found in the dictionary."""
    exploded = word_lists.withColumn(
        "sentiment", F.explode(F.lit(list(corpus.sizes)).cast("array<string>"))
    )
    keys = F.transform(
        F.array_distinct("words"), lambda word: F.concat_ws("\t", "sentiment", word)
    )
    matched = corpus.dictionary.look_up_each(
        exploded.withColumn("_list", F.struct("sentiment", key)),
        "_list",
        keys,
        ["term"],
    )
    return matched.select(
        "sentiment",
        key,
        F.slice(F.array_compact("found.term"), 1, TOP_WORDS).alias("words"),
    )


def _count_window_cooccurrences(
    offsets: np.ndarray,
    word_ids: np.ndarray,
    size: int,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, int]:
    """Return the number of `size`-token windows containing both words of each pair, and the total window count."""
    n_windows = np.maximum(np.diff(offsets) - size + 1, 1)
    window_offsets = lengths_to_offsets(n_windows)
    token_indices = np.flatnonzero(word_ids >= 0)
    words = word_ids[token_indices]
    doc_ids = np.searchsorted(offsets, token_indices, side="right") - 1
    positions = token_indices - offsets[doc_ids]
    starts = window_offsets[doc_ids] + np.maximum(positions - size + 1, 0)
    stops = window_offsets[doc_ids] + np.minimum(positions + 1, n_windows[doc_ids])

    counts = np.zeros(len(low), dtype=np.int64)
    for batch_start in range(0, window_offsets[-1], WINDOWS_PER_BATCH):
        in_batch = slice(
            np.searchsorted(stops, batch_start, side="right"),
            np.searchsorted(starts, batch_start + WINDOWS_PER_BATCH),
        )
        deltas = np.zeros(
            (words.max(initial=low.max()) + 1, WINDOWS_PER_BATCH + 1), dtype=np.int32
        )
        np.add.at(
            deltas, (words[in_batch], np.maximum(starts[in_batch] - batch_start, 0)), 1
        )
        np.add.at(
            deltas,
            (
                words[in_batch],
                np.minimum(stops[in_batch] - batch_start, WINDOWS_PER_BATCH),
            ),
            -1,
        )
        bitmaps = np.packbits(
            deltas.cumsum(axis=1, dtype=np.int32)[:, :-1] > 0, axis=1
        ).view(np.uint64)
        counts += np.bitwise_count(bitmaps[low] & bitmaps[high]).sum(
            axis=1, dtype=np.int64
        )
    return counts, window_offsets[-1]


def _count_cooccurrences(documents: DataFrame, pairs: pa.Table) -> DataFrame:
    """Compute the `COUNT_COLUMNS` for every word pair. `pairs` must also pair each word with itself."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pairs["low"].unique()
        low, high = (
            pc.index_in(pairs[side], words).to_numpy() for side in ("low", "high")
        )
        totals = np.zeros((len(COUNT_COLUMNS), pairs.num_rows), dtype=np.int64)
        for batch in batches:
            for sentiment in pairs["sentiment"].unique():
                mask = pc.equal(pairs["sentiment"], sentiment).to_numpy()
                offsets, tokens = flatten_lists(
                    batch["tokens"].filter(pc.equal(batch["sentiment"], sentiment))
                )
                word_ids = pc.index_in(tokens, words).fill_null(-1).to_numpy()
                for count_index, size in ((0, WHOLE_DOCUMENT_WINDOW), (2, WINDOW_SIZE)):
                    counts, n_windows = _count_window_cooccurrences(
                        offsets, word_ids, size, low[mask], high[mask]
                    )
                    totals[count_index, mask] += counts
                    totals[count_index + 1, mask] += n_windows
        yield from pa.table(
            [*pairs.columns, *totals], PAIR_KEYS + COUNT_COLUMNS
        ).to_batches()

    schema = ", ".join(
        [f"{name} string" for name in PAIR_KEYS]
        + [f"{name} bigint" for name in COUNT_COLUMNS]
    )
    partial_counts = documents.select("sentiment", "tokens").mapInArrow(
        count_partition, schema
    )
    return partial_counts.groupBy(PAIR_KEYS).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def _aggregate_coherence_scores(
    pair_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute coherence scores from one row of counts per word list and ordered word pair (i, j)."""
    i, j = F.col("i"), F.col("j")
    by_i = Window.partitionBy(*keys, "i")
    by_j = Window.partitionBy(*keys, "j")
    p_document = F.col("documents") / F.col("all_documents")
    p_window = F.col("windows") / F.col("all_windows")
    p_joint = p_window + EPSILON
    p_independent = F.max(F.when(i == j, p_window)).over(by_i) * F.max(
        F.when(i == j, p_window)
    ).over(by_j)
    p_conditional = (p_document + EPSILON) / F.max(F.when(i == j, p_document)).over(
        by_i
    )
    npmi, topic_npmi = F.col("npmi"), F.col("whole")
    per_word = (
        pair_counts.repartition(parallelism(pair_counts.sparkSession), *keys)
        .withColumns(
            {
                "npmi": F.log(p_joint / p_independent) / -F.log(p_joint),
                "log_share": F.when(i < j, F.log(p_conditional)),
            }
        )
        .withColumn("whole", F.sum(npmi).over(by_j))
        .groupBy(*keys, "i")
        .agg(
            F.try_divide(
                F.sum(npmi * topic_npmi),
                F.sqrt(F.sum(npmi * npmi) * F.sum(topic_npmi * topic_npmi)),
            ).alias("cosine"),
            F.sum("log_share").alias("log_share"),
            F.count("log_share").alias("n_pairs"),
        )
    )
    return per_word.groupBy(*keys).agg(
        F.count(i).cast("int").alias("n_words"),
        F.try_divide(F.sum("log_share"), F.sum("n_pairs")).alias("u_mass"),
        F.when(F.count(i) > 1, F.avg("cosine")).alias("c_v"),
    )


def compute_coherence(word_lists: DataFrame, documents: DataFrame) -> DataFrame:
    """Replace `words` (at most `TOP_WORDS` distinct terms for the list's `sentiment`) with coherence scores.

    All other columns of `word_lists` form the list's key. `u_mass` and `c_v` are null when `n_words` is below 2.
    Word pairs are sent to the tasks in batches of about `LISTS_PER_SCAN` lists.
    """
    word_lists = checkpoint(word_lists)
    keys = [name for name in word_lists.columns if name != "words"]
    word_pairs = (
        word_lists.select(*keys, "words", F.posexplode_outer("words").alias("i", "a"))
        .select(*keys, "i", "a", F.posexplode_outer("words").alias("j", "b"))
        .select(
            *keys,
            "i",
            "j",
            F.least("a", "b").alias("low"),
            F.greatest("a", "b").alias("high"),
        )
    )
    n_scans = max(math.ceil(word_lists.count() / LISTS_PER_SCAN), 1)

    def count_bucket(bucket_id: int) -> DataFrame:
        bucket = word_pairs.filter(
            F.pmod(F.xxhash64(*keys), F.lit(n_scans)) == bucket_id
        )
        return bucket.join(
            _count_cooccurrences(
                documents, bucket.select(PAIR_KEYS).dropna().distinct().toArrow()
            ),
            PAIR_KEYS,
            "left",
        )

    return _aggregate_coherence_scores(
        union_all(map(count_bucket, range(n_scans))), keys
    )
