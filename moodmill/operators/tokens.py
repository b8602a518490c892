"""Tokenization: split text into words, remove stop words, then lemmatize or stem."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import run_concurrently, spread
from moodmill.functions import text
from moodmill.functions.stemming import stem_tokens
from moodmill.operators.lookup import LookupTable
from moodmill.sources.tables import read_table, table_path

SPLITTERS = {
    "clean": text.clean_words,
    "plain": text.plain_words,
    "unaccented": text.unaccented_words,
    "linguistic": text.linguistic_words,
}
LEMMAS, STEMS, RAW_WORDS = WORD_FORMS = ("lem", "stem", "none")
MAX_INLINE_STOP_WORDS = 2_000


@dataclass(frozen=True)
class Tokenizer:
    """A tokenization configuration and the lookup tables it requires.

    The word form `none` skips preprocessing: it uses the plain splitter and keeps stop words.
    """

    splitter: str
    word_form: str
    stop_words: LookupTable | None = None
    lemmas: LookupTable | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        directory: str | None,
        splitter: str = "clean",
        word_form: str = LEMMAS,
    ) -> Tokenizer:
        """Load the `stop_words` and `lemmas` tables from `directory`, if `word_form` requires them."""
        if word_form == RAW_WORDS:
            return cls("plain", word_form)
        if directory is None:
            raise ValueError("Text columns need a folder with word lists")
        readers = [
            lambda: LookupTable.of(read_table(spark, directory, "stop_words"), "word")
        ]
        if word_form == LEMMAS:
            readers.append(
                lambda: LookupTable.of(read_table(spark, directory, "lemmas"), "form")
            )
        return cls(splitter, word_form, *run_concurrently(spark, *readers))

    def save(self, directory: str) -> None:
        """Save the lookup tables for `load`, so that new data is tokenized exactly like the training data."""
        tables = {"stop_words": self.stop_words, "lemmas": self.lemmas}
        if writers := [
            partial(table.save, table_path(directory, name))
            for name, table in tables.items()
            if table
        ]:
            run_concurrently(self.stop_words.spark, *writers)

    def tokenize(self, df: DataFrame, key: str, text_col: Column | str) -> DataFrame:
        """Add the array column `tokens`, which is empty for null text. `key` must be a unique column."""
        tokenized_df = spread(df, key).withColumn(
            "tokens", SPLITTERS[self.splitter](text_col)
        )
        if self.word_form == RAW_WORDS:
            return tokenized_df
        tokenized_df = self._drop_stop_words(tokenized_df, key)
        if self.word_form == STEMS:
            return tokenized_df.withColumn("tokens", stem_tokens("tokens"))
        return self.lemmas.replace_each(tokenized_df, key, "tokens", "lemma")

    def _drop_stop_words(self, df: DataFrame, key: str) -> DataFrame:
        if self.stop_words.is_small and self.stop_words.size <= MAX_INLINE_STOP_WORDS:
            stop_words = self.stop_words.entries["word"].to_pylist()
            return df.withColumn(
                "tokens", F.filter("tokens", lambda token: ~token.isin(stop_words))
            )
        matched_df = self.stop_words.look_up_each(df, key, F.col("tokens"), ["word"])
        masked_tokens = F.zip_with(
            "found.word",
            "tokens",
            lambda stop_word, token: F.when(stop_word.isNull(), token),
        )
        return matched_df.withColumn("tokens", F.array_compact(masked_tokens)).drop(
            "found"
        )
