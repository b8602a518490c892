"""Near-duplicate detection with SimHash (Charikar 2002).

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the near-neighbour
search, so any number of exact duplicates costs no more than a single document.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moodmill.execution import checkpoint
from moodmill.functions.hashing import SEED
from moodmill.functions.literals import unique_column_name
from moodmill.llm.ball_hashing import find_near_pairs
from moodmill.llm.texts import TextBatch, Words, make_normalization_table, make_text_udf
from moodmill.operators.components import connected_components
from moodmill.operators.lookup import salted_join

NORMALIZATION_TABLE = make_normalization_table(b" \t\n\v\f\r")
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(
    text: Column | str, shingle_words: int = SHINGLE_WORDS, seed: int = SEED
) -> Column:
    """Return the full text's SimHash as a bigint. A bit is set if over half of the shingles' XXH64 hashes set it.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is `shingle_words` words joined by spaces, and
    duplicate shingles are counted. A text with fewer words is a single shingle; null or blank text hashes to 0.
    """

    def simhash_texts(texts: pa.Array) -> pa.Array:
        words = Words.of(TextBatch.of(texts), NORMALIZATION_TABLE)
        starts, stops = words.windows(shingle_words)
        shingle_slices = map(
            slice, words.bounds[starts].tolist(), (words.bounds[stops] - 1).tolist()
        )
        shingles = map(words.joined.__getitem__, shingle_slices)
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(seed)), "<u8", len(starts)
        )
        n_shingles = np.diff(starts.searchsorted(words.offsets))
        bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(
                2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
            ).view("<i8")
        )

    return make_text_udf(simhash_texts, "bigint")(text)


def near_duplicate_groups(
    documents: DataFrame,
    *,
    key: Column | str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `key`, `fingerprint` and `group` (the smallest key in the group) of every input row.

    Documents are linked if the Hamming distance between their fingerprints is at most `max_distance`, and groups
    are the connected components. Null and blank texts are linked like any other. Duplicate rows are preserved. Rows
    with a null key are grouped too, but `group` is null only if all keys in the group are. Other columns are ignored.
    """
    key = F.col(key) if isinstance(key, str) else key
    fingerprints_df = checkpoint(
        documents.select(
            key.alias("key"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first_key"))
    )
    components_df = connected_components(
        find_near_pairs(distinct_df.select("fingerprint"), max_distance)
    )

    linked_df = checkpoint(
        components_df.toDF("fingerprint", "component").join(distinct_df, "fingerprint")
    )
    min_keys_df = linked_df.groupBy("component").agg(F.min("first_key").alias("group"))
    linked_groups_df = salted_join(
        linked_df, min_keys_df, "component", ["fingerprint"], linked_df.count()
    )
    with_unlinked_df = distinct_df.join(
        linked_groups_df.select("fingerprint", "group"), "fingerprint", "left"
    )
    groups_df = checkpoint(
        with_unlinked_df.select(
            "fingerprint", F.coalesce("group", "first_key").alias("group")
        )
    )
    return salted_join(fingerprints_df, groups_df, "fingerprint", ["key"]).select(
        "key", "fingerprint", "group"
    )


def drop_near_duplicates(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep one row per near-duplicate group, with all columns. `options` are passed to `near_duplicate_groups`.

    The row with the smallest key is kept, nulls last. Ties are broken by text hash, and duplicate rows are kept once.
    """
    row_key = F.struct(
        F.col(key).isNull().alias("is_null"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("text"),
    )
    row_key_col = unique_column_name(documents.columns, "row")
    groups_df = near_duplicate_groups(documents, key=row_key, text=text, **options)
    canonical_keys_df = (
        groups_df.filter(F.col("key") == F.col("group"))
        .select(F.col("key").alias(row_key_col))
        .distinct()
    )
    return (
        documents.withColumn(row_key_col, row_key)
        .dropDuplicates([row_key_col])
        .join(canonical_keys_df, row_key_col, "left_semi")
        .drop(row_key_col)
    )
