"""Synthetic training data for the secret scanner, for teams without a labelled set of real keys and identifiers.

Real keys are randomly generated, so random strings work as well as leaked keys. Negative examples are identifiers
built from the corpus vocabulary, so that long words in any language are not misclassified as keys.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.execution import union_all
from moodmill.functions.hashing import SEED, random_index, random_long

# Character sets commonly used for secret keys.
KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
)
KEY_LENGTH = 32
# Words that are common in source code and rare in prose.
CODE_WORDS = """
    abstract access account adapter add address api application array async auth backup base batch block buffer build
    bundle byte cache callback check class click client close column command config connection context controller copy
    count create current data debug default delete dialog directory display document element error event exception
    execute export factory fetch field file filter find flag format frame function get global group handler hash header
    http id image index init input instance item java job json key layout length library link list load lock log manager
    map max message method min mock model module name network new next node null number object offset open option
    output package page parse path plugin pointer process project property proxy public query queue read remove request
    resource response result row schema search select server service session set size socket source stack start state
    status stream string subject sync system table task template test text thread time type update url user util valid
    value vector version view widget window worker write xml zone
""".split()
WORDS_PER_IDENTIFIER = 3


def build_labelled_samples(
    documents: DataFrame,
    text: str = "text",
    n_samples: int = 20_000,
    max_documents: int = 2_000,
    seed: int = SEED,
) -> DataFrame:
    """Build a training set with the columns `sample` and `is_random`.

    It contains `n_samples` random keys, `n_samples` identifiers built from `CODE_WORDS`, and up to `n_samples`
    identifiers built from at most `max_documents` distinct texts, sampled by hash. Null texts are skipped.
    """
    spark = documents.sparkSession
    code_words = F.lit(CODE_WORDS)
    sampled_words = [
        code_words[random_index(F.size(code_words), f"word {n}", seed, "id")]
        for n in range(WORDS_PER_IDENTIFIER)
    ]
    phrase_dfs = [
        spark.range(n_samples).select(F.array(*sampled_words).alias("words")),
        _sample_phrases(
            documents.select(F.col(text).alias("text")).dropna(),
            n_samples,
            max_documents,
            seed,
        ),
    ]
    identifiers_df = union_all(phrase_dfs).select(
        _build_identifier(F.col("words"), seed).alias("sample")
    )
    keys_df = generate_random_keys(spark, n_samples, seed)
    return identifiers_df.withColumn("is_random", F.lit(False)).unionByName(
        keys_df.withColumn("is_random", F.lit(True))
    )


def generate_random_keys(
    spark: SparkSession, n_keys: int, seed: int = SEED
) -> DataFrame:
    """Generate `n_keys` random strings in a `sample` column, cycling through `KEY_ALPHABETS`."""
    alphabet = F.lit(list(KEY_ALPHABETS))[F.col("id") % len(KEY_ALPHABETS)]
    characters = F.transform(
        F.sequence(F.lit(1), F.lit(KEY_LENGTH)),
        lambda position: F.substring(
            alphabet,
            random_index(F.length(alphabet), "key", seed, "id", position) + 1,
            1,
        ),
    )
    return spark.range(n_keys).select(F.array_join(characters, "").alias("sample"))


def _sample_phrases(
    texts_df: DataFrame, n_phrases: int, max_documents: int, seed: int
) -> DataFrame:
    """Sample phrases of consecutive words. Words adjacent to digits are excluded because they may be part of a key."""
    sample_key = random_long("sample texts", seed, "text")
    cutoff_df = (
        texts_df.select(sample_key.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_documents)
        .agg(F.max("draw"))
    )
    word_pattern = r"(?<![\w+/=-])[A-Za-z]++(?![\w+/=-])"
    separator_pattern = r"\W{1,4}+"
    phrase = F.explode(
        F.regexp_extract_all(
            "text",
            F.lit(separator_pattern.join([word_pattern] * WORDS_PER_IDENTIFIER)),
            0,
        )
    )
    return (
        texts_df.filter(sample_key <= F.lit(cutoff_df.first()[0]))
        .distinct()
        .select(phrase.alias("phrase"))
        .orderBy(random_long("sample phrases", seed, "phrase"), "phrase")
        .limit(n_phrases)
        .select(F.split("phrase", separator_pattern).alias("words"))
    )


def _build_identifier(words: Column, seed: int) -> Column:
    """Join the words using a naming convention chosen by their hash, occasionally adding a numeric suffix."""
    lowercased = F.transform(words, F.lower)
    capitalized = F.transform(words, F.initcap)
    styles = [
        F.concat(
            lowercased[0],
            F.array_join(F.slice(capitalized, 2, WORDS_PER_IDENTIFIER), ""),
        ),
        F.array_join(capitalized, ""),
        *(F.array_join(lowercased, separator) for separator in ("", "_", "-", "/")),
        *(F.upper(F.array_join(lowercased, separator)) for separator in ("", "_")),
    ]
    number = random_index(F.lit(3_000), "number", seed, words).cast("string")
    suffix = F.when(
        random_index(F.lit(6), "numbered", seed, words) == 0, number
    ).otherwise("")
    return F.concat(
        F.array(*styles)[random_index(F.lit(len(styles)), "style", seed, words)], suffix
    )
