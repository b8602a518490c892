"""Functions for trimming, cleaning and tokenizing Unicode text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.arrays import (
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Regex character classes for whitespace and word characters, without the enclosing brackets.
SPACE_CHAR_CLASS = r"\t-\r\x85\p{Z}"
WORD_CHAR_CLASS = r"\p{L}\p{N}_"

# English contractions without an apostrophe; each is split after its third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")
# English contraction suffixes that are treated as separate tokens.
CLITICS = ("n't", "'s", "'m", "'d", "'ll", "'re", "'ve")


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trim(text), F.lit(""))


def trim_to_empty(text: Column | str) -> Column:
    """Trim the text, returning an empty string for null."""
    return F.coalesce(trim(text), F.lit(""))


def _lower_or_empty(text: Column | str) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))


def _extract_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _split_contractions(text: Column) -> Column:
    prefix_pattern = "|".join(
        f"{word[:3]}(?={word[3:]}(?![{WORD_CHAR_CLASS}]))" for word in CONTRACTIONS
    )
    first_letters = "".join(word[0] for word in CONTRACTIONS)
    # Java's lookbehind reads one UTF-16 code unit, so it sees a letter outside the BMP as a surrogate.
    return F.regexp_replace(
        text,
        rf"(?=[{first_letters}])(?<![{WORD_CHAR_CLASS}\p{{Cs}}])({prefix_pattern})",
        "$1 ",
    )


def plain_words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, numbers and underscores."""
    return _extract_all(_lower_or_empty(text), f"[a-z{WORD_CHAR_CLASS}]++")


def clean_text(text: Column | str) -> Column:
    """Lowercase the text and remove URLs, mentions, digits and punctuation."""
    without_urls = F.regexp_replace(
        _lower_or_empty(text), f"http[^{SPACE_CHAR_CLASS}]+", ""
    )
    # The lookahead rules out the most common characters before the slow Unicode property checks.
    return F.regexp_replace(
        without_urls,
        rf"(?![a-z ])(?:@[{WORD_CHAR_CLASS}]+|\p{{Nd}}|[^{WORD_CHAR_CLASS}{SPACE_CHAR_CLASS}])",
        "",
    )


def clean_words(text: Column | str) -> Column:
    """Clean and tokenize the text, keeping only alphabetic tokens."""
    normalized = F.regexp_replace(
        _split_contractions(clean_text(text)), f"(?![a-z ])[{SPACE_CHAR_CLASS}]", " "
    )
    numbers_masked = F.regexp_replace(normalized, r"\p{N}", "_")
    return F.filter(
        F.split(numbers_masked, " "), lambda word: (word != "") & ~word.contains("_")
    )


def _normalize_nfkd(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFKD")


def unaccented_words(text: Column | str) -> Column:
    """Apply NFKD normalization and strip combining marks before tokenizing, so that spelling variants match."""
    unaccented = F.regexp_replace(
        F.arrow_udf(_normalize_nfkd, "string")(text), r"\p{M}+", ""
    )
    return F.filter(
        plain_words(unaccented), lambda word: F.ltrim(word, F.lit("_")) != ""
    )


def linguistic_words(text: Column | str) -> Column:
    """Tokenize raw text in Penn Treebank style, dropping punctuation.

    Contractions are split (`don't` becomes `do`, `n't`). Numbers (`3.50`, `1,000`, `10:30`), hyphenated words
    and dotted names are kept intact, and a run of emoji or other pictographs forms a single token.
    """
    word_char = rf"[{WORD_CHAR_CLASS}\p{{M}}]"
    straight_quotes = F.translate(_lower_or_empty(text), "‘’", "''")
    clitic_pattern = f"(?:{'|'.join(CLITICS)})(?!{word_char})"
    clitics_split = F.regexp_replace(
        straight_quotes, f"(?<={word_char})({clitic_pattern})", " $1"
    )
    word_pattern = (
        rf"[\p{{L}}\p{{N}}](?:{word_char}|[-./'](?={word_char})|(?<=\d)[,:](?=\d))*+"
    )
    return _extract_all(
        _split_contractions(clitics_split),
        rf"{clitic_pattern}|{word_pattern}|\p{{So}}++",
    )


def prefix_tokens(
    prefixes: pa.Array, token_lists: pa.Array, separator: str
) -> pa.ListArray:
    """Prepend each row's prefix to its tokens in an Arrow batch. A null prefix leaves the tokens unchanged."""
    offsets, tokens = flatten_lists(token_lists)
    token_prefixes = prefixes.take(
        np.repeat(np.arange(len(prefixes)), np.diff(offsets))
    )
    prefixed = pc.binary_join_element_wise(
        token_prefixes, tokens, pa.scalar(separator, tokens.type)
    )
    return to_list_array(offsets, pc.coalesce(prefixed, tokens))


def build_bigrams(token_lists: pa.Array, separator: str) -> pa.ListArray:
    """Join adjacent tokens into bigrams for each token list in an Arrow batch."""
    offsets, tokens = flatten_lists(token_lists)
    n_bigrams = np.maximum(np.diff(offsets) - 1, 0)
    starts = concat_ranges(offsets[:-1], n_bigrams)
    bigrams = pc.binary_join_element_wise(
        tokens.take(starts), tokens.take(starts + 1), pa.scalar(separator, tokens.type)
    )
    return to_list_array(lengths_to_offsets(n_bigrams), bigrams)
