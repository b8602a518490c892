"""Encode text as token ids using a pretrained tokenizer file."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from moodmill.arrays import flatten_lists, lengths_to_offsets, concat_ranges
from moodmill.llm.texts import decode, encode_utf8, slice_texts, make_text_udf
from moodmill.sources.files import read_text

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHED_WORDS = 2**21
MAX_CACHED_BYTES = 2**25
BYTES_PER_LOOKUP = 2**23
# Sample words and ASCII whitespace separators, used to check whether a tokenizer encodes words independently.
PROBE_WORDS = (
    "",
    "the",
    "The",
    "it's",
    "'s",
    "7",
    "2024",
    ".",
    "!?",
    "\u00e9",
    "\u0301",
    "\u03a3",
    "\u4e2d",
    "\u00a0",
)
PROBE_SEPARATORS = (" ", "  ", "\t", "\n", "\v", "\f", "\r", "\n\n")
# Latin letters followed by ASCII punctuation.
PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]*)(?P<marks>[!-/:-@\\[-`{-~]*)$"
LOWERCASE_LETTERS = string.ascii_lowercase + "".join(
    filter(str.isalpha, map(chr, range(0xDF, 0x100)))
)

# The concatenated token ids of several texts, and the offsets at which each text's ids start.
RaggedIds = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, defaulting to the local directory set in `TOKENIZER_DIR`."""
    return f"{folder or 'file://' + os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{name}"


def pack_ids(ids: np.ndarray, offsets: np.ndarray, id_type: str = "<u4") -> pa.Array:
    """Pack token ids into a binary array whose element `i` holds `ids[offsets[i]:offsets[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.dtype(id_type).itemsize),
        pa.py_buffer(ids.astype(id_type)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer that never adds special tokens, truncates or pads.

    If the tokenizer ignores whitespace, a word's ids do not depend on its context. Each Python worker then keeps a
    bounded cache of ids by word and tokenizes only the cache misses. If the tokenizer also normalizes case and splits
    off punctuation (`folds_spelling`), `The`, `the` and `the,` share one cached word. If `model_spelling` is known,
    lowercase words go directly to the tokenizer's model, skipping normalization and pre-tokenization, which would
    not split them.
    """

    worker_state: Broadcast
    n_ids: int
    drops_white_space: bool
    folds_spelling: bool
    special_tokens_as_text: bool
    model_spelling: dict[int, str] | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, special_tokens_as_text: bool = False
    ) -> Encoder:
        """Load and broadcast a tokenizer from a `tokenizers` JSON file.

        With `special_tokens_as_text`, special tokens in the input are encoded as plain text, not as their own ids.
        """
        tokenizer = Tokenizer.from_str(read_text(spark, path, "the tokenizer"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        n_ids = max(tokenizer.get_vocab().values()) + 1
        state = spark.sparkContext.broadcast({"tokenizer": tokenizer})
        flags = _ignores_whitespace(tokenizer), _is_normalization_invariant(tokenizer)
        return cls(
            state,
            n_ids,
            *flags,
            special_tokens_as_text,
            _infer_letter_mapping(tokenizer),
        )

    def token_ids(self, text: Column | str, id_type: str = "<u4") -> Column:
        """Return a binary column of all token ids in `text`, packed as NumPy dtype `id_type`. Null counts as empty."""
        if self.n_ids - 1 > np.iinfo(id_type).max:
            raise ValueError(f"{self.n_ids:,} ids do not fit the type {id_type}")

        def encode_texts(texts: pa.Array) -> pa.Array:
            return pack_ids(*self.encode(texts), id_type)

        return make_text_udf(encode_texts, "binary", 2**16, BYTES_PER_LOOKUP)(text)

    def encode(self, texts: pa.Array) -> RaggedIds:
        """Encode a batch of texts in full. Called inside a Spark task."""
        if not self.drops_white_space:
            return self._tokenize(texts)
        if not self.folds_spelling:
            return _encode_by_word(texts, self._remembered)
        return _encode_by_word(
            texts,
            lambda words: _encode_by_word(_normalize_words(words), self._remembered),
        )

    def _tokenize(self, texts: pa.Array) -> RaggedIds:
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self.worker_state.value["tokenizer"]
        id_type = np.min_scalar_type(self.n_ids)
        tokenizer.encode_special_tokens = self.special_tokens_as_text
        ids, lengths = [np.empty(0, id_type)], []
        for chunk in slice_texts(texts):
            strings = list(map(decode, encode_utf8(texts[chunk])))
            id_lists = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), id_type))
            lengths += map(len, id_lists)
        return np.concatenate(ids), lengths_to_offsets(
            np.array(lengths, dtype=np.int64)
        )

    def _tokenize_words(self, words: pa.Array) -> RaggedIds:
        if self.model_spelling is None:
            return self._tokenize(words)
        is_lower = pc.match_substring_regex(
            words, f"^[{LOWERCASE_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        other_ids, other_offsets = self._tokenize(words.filter(~is_lower))
        tokenize = self.worker_state.value["tokenizer"].model.tokenize
        ids = []
        ends = []
        for word in words.filter(is_lower).to_numpy(zero_copy_only=False):
            ids += [
                token.id
                for token in tokenize(
                    word if word.isascii() else word.translate(self.model_spelling)
                )
            ]
            ends.append(len(ids))
        offsets = np.append(
            other_offsets, other_offsets[-1] + np.array(ends, dtype=np.int64)
        )
        indices = (
            np.where(
                is_lower,
                len(other_offsets) - 1 + is_lower.cumsum(),
                (~is_lower).cumsum(),
            )
            - 1
        )
        return _gather_ids(
            np.append(other_ids, np.array(ids, other_ids.dtype)), offsets, indices
        )

    def _remembered(self, words: pa.Array) -> RaggedIds:
        """Look up the ids of distinct words in the worker's cache, tokenizing only the cache misses."""
        state = self.worker_state.value
        cached_words, ids, offsets = state.get("memory") or (
            words[:0],
            *self._tokenize(words[:0]),
        )
        # Build the hash table on the smaller input and probe it with the larger cache to keep the table small.
        matches = pc.index_in(cached_words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_new = cache_indices < 0
        cache_indices[is_new] = len(cached_words) + np.arange(is_new.sum())

        new_words = words.filter(is_new)
        new_ids, new_offsets = self._tokenize_words(new_words)
        ids = np.append(ids, new_ids)
        offsets = np.append(offsets, offsets[-1] + new_offsets[1:])
        cached_words = pa.concat_arrays([cached_words, new_words])
        if (
            len(cached_words) <= MAX_CACHED_WORDS
            and cached_words.nbytes <= MAX_CACHED_BYTES
        ):
            state["memory"] = cached_words, ids, offsets
        return _gather_ids(ids, offsets, cache_indices)


def _gather_ids(ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray) -> RaggedIds:
    starts = offsets.take(indices)
    lengths = offsets[1:].take(indices) - starts
    return ids.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)


def _encode_by_word(
    texts: pa.Array, encode_distinct: Callable[[pa.Array], RaggedIds]
) -> RaggedIds:
    """Encode texts word by word, splitting them and gathering ids in small chunks that share one word dictionary."""
    chunks = [
        flatten_lists(pc.ascii_split_whitespace(texts[span].cast(pa.string())))
        for span in slice_texts(texts)
    ]
    dict_array = (
        pa.chunked_array([words for _, words in chunks], pa.string())
        .dictionary_encode()
        .combine_chunks()
    )
    ids_by_word = encode_distinct(dict_array.dictionary)
    codes = dict_array.indices.to_numpy()
    ids = [ids_by_word[0][:0]]
    lengths = [np.empty(0, dtype=np.int64)]
    for word_offsets, words in chunks:
        chunk_ids, offsets = _gather_ids(
            *ids_by_word, codes[: len(words)].astype(np.intp)
        )
        codes = codes[len(words) :]
        ids.append(chunk_ids)
        lengths.append(np.diff(offsets[word_offsets]))
    pa.default_memory_pool().release_unused()
    return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and split off trailing punctuation in words matching `PLAIN_WORD_PATTERN`; keep others as is."""
    letters, punctuation = pc.extract_regex(words, PLAIN_WORD_PATTERN).flatten()
    return pc.coalesce(
        pc.binary_join_element_wise(pc.ascii_lower(letters), punctuation, " "), words
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    if tokenizer.pre_tokenizer is None or any(
        map(str.isspace, "".join(_get_added_tokens(tokenizer)))
    ):
        return False
    ids = {word: _encode_text(tokenizer, word) for word in PROBE_WORDS}
    probes = product(PROBE_WORDS, PROBE_SEPARATORS, PROBE_WORDS)
    return all(
        _encode_text(tokenizer, left + sep + right) == ids[left] + ids[right]
        for left, sep, right in probes
    )


def _is_normalization_invariant(tokenizer: Tokenizer) -> bool:
    if any(
        re.match(PLAIN_WORD_PATTERN, token) for token in _get_added_tokens(tokenizer)
    ):
        return False
    suffixes = ["", *string.punctuation, string.punctuation]
    words = list(
        map(
            "".join,
            product(["the", "The", string.ascii_uppercase, "\u00c9t\u00e9"], suffixes),
        )
    )
    normalized = _normalize_words(pa.array(words)).to_pylist()
    return all(
        _encode_text(tokenizer, word) == _encode_text(tokenizer, norm)
        for word, norm in zip(words, normalized)
    )


def _infer_letter_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Return a translation table from lowercase letters to the form in which the tokenizer's model receives them.

    Return None unless lowercase words reach the model unsplit and with a-z unchanged.
    """
    if tokenizer.pre_tokenizer is None or not _is_normalization_invariant(tokenizer):
        return None

    def pre_tokenize(word: str) -> list[str]:
        normalized = (
            word
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(word)
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    mapping = {
        ord(letter): "".join(pre_tokenize(letter))
        for letter in LOWERCASE_LETTERS
        if not letter.isascii()
    }
    mapping |= {ord(letter): letter for letter in string.ascii_lowercase}
    pairs = list(map("".join, product(LOWERCASE_LETTERS, repeat=2)))
    probes = [*LOWERCASE_LETTERS, "".join(pairs)]
    return (
        mapping
        if all(pre_tokenize(word) == [word.translate(mapping)] for word in probes)
        else None
    )
