"""Porter stemmer, following the original 1980 paper ("An algorithm for suffix stripping", Program 14(3))."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from moodmill.arrays import flatten_lists, to_list_array

# Suffix-to-replacement rules for steps 1a, 2, 3 and 4 of the paper.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)
MAX_SUFFIX_LENGTH = 7


def _cv_pattern(word: str) -> str:
    """Return the word's consonant/vowel pattern, with `c` for each consonant and `v` for each vowel."""
    pattern = ["v"]
    for letter in word:
        pattern.append(
            "v" if letter in "aeiou" or (letter == "y" and pattern[-1] == "c") else "c"
        )
    return "".join(pattern[1:])


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _is_one_short_syllable(word: str) -> bool:
    return (
        _measure(word) == 1
        and _cv_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: Mapping[str, str], min_measure: int) -> str:
    """Apply the rule with the longest matching suffix if the remaining stem's measure is at least `min_measure`."""
    for suffix_start in range(max(len(word) - MAX_SUFFIX_LENGTH, 0), len(word)):
        if (suffix := word[suffix_start:]) in rules:
            stem = word[:suffix_start]
            rule_applies = _measure(stem) >= min_measure and (
                suffix != "ion" or stem.endswith(("s", "t"))
            )
            return stem + rules[suffix] if rule_applies else word
    return word


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    stem = word.removesuffix("ed" if word.endswith("ed") else "ing")
    if stem == word or "v" not in _cv_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")) or _is_one_short_syllable(stem):
        return stem + "e"
    has_double_consonant = stem[-2:] == stem[-1] * 2 and _cv_pattern(stem).endswith("c")
    return stem[:-1] if has_double_consonant and stem[-1] not in "lsz" else stem


def porter_stem(word: str) -> str:
    """Return the stem of a lowercase word. Characters outside a-z are treated as consonants."""
    if len(word) <= 2:
        return word
    word = _strip_participle(_replace_suffix(word, PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in (
        (DOUBLE_SUFFIXES, 1),
        (DERIVATIONAL_SUFFIXES, 1),
        (FINAL_SUFFIXES, 2),
    ):
        word = _replace_suffix(word, rules, min_measure)
    if (
        word.endswith("e")
        and _measure(word[:-1]) > 0
        and not _is_one_short_syllable(word[:-1])
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _stem_batch(token_lists: pa.Array) -> pa.Array:
    offsets, tokens = flatten_lists(token_lists)
    encoded = tokens.dictionary_encode()
    distinct_stems = pa.array(
        map(porter_stem, encoded.dictionary.to_pylist()), pa.string()
    )
    return to_list_array(offsets, distinct_stems.take(encoded.indices))


def stem_tokens(tokens: Column | str) -> Column:
    """Stem every token in an array column. Each distinct token is stemmed only once per Arrow batch."""
    return F.arrow_udf(_stem_batch, "array<string>")(tokens)
