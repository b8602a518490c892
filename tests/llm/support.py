"""Small test corpora with edge cases, and plain-Python reference implementations of the operators."""

import random
import re
from collections import defaultdict

import xxhash

from moodmill.execution import create_local_df
from moodmill.llm.corpus import DOCUMENTS_SCHEMA

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "key size group row copy copies target fingerprint overlap found label language draw start ids".split()
LONG_TEXT = " ".join(f"long{i % 997} wörd{i % 13}" for i in range(70_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1234 !!",
    "x",
    "\U0001f600 中文 İΣ\x00",
    "same text",
    "same text",
    LONG_TEXT,
]


def corpus(spark, texts, ids=None, **columns):
    """Build a documents DataFrame with up to three partitions from `texts` and any other columns passed as lists."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            **{name: values[i] for name, values in columns.items()},
        }
        for i, (doc_id, text) in enumerate(zip(ids, texts))
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS),
        "7 AS `dotted.name`",
    )


def generate_text(
    seed, n_words, syllables=("ka", "lo", "mi", "ten", "ur", "sha", "vo", "ne")
):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def reference_simhash(text, shingle_words=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_connected_components(edges):
    """Map each node that has an edge to the smallest node in its connected component."""
    neighbours, components = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components
