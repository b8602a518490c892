"""A quality classifier that feeds pooled random-indexing word vectors into a two-layer network.

The word vectors are learned from the full corpus in one scan. The network is trained on a bounded sample of the
labelled documents. Scoring takes one more scan and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.arrays import flatten_lists, to_list_array
from moodmill.functions.hashing import random_long
from moodmill.llm.network import MLPClassifier
from moodmill.llm.saving import load_arrays, save_arrays
from moodmill.llm.texts import make_text_udf
from moodmill.llm.word_vectors import RandomIndexing


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that annotators would label a text 1."""

    indexing: RandomIndexing
    word_vectors: Broadcast
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
        indexing: RandomIndexing = RandomIndexing(),
        n_hidden: int = 32,
        max_labelled_rows: int = 20_000,
    ) -> QualityClassifier:
        """Fit word vectors on all `documents` and train the network on those labelled 0 or 1 in `labels`.

        Training uses at most `max_labelled_rows` rows, sampled by key hash. Other label values, null keys and keys
        with no matching document are ignored. Conflicting labels resolve to the minimum, and rows are deduplicated.
        If either class is missing, the model predicts the smoothed positive rate, which is 0.5 with no labels.
        """
        word_vectors = documents.sparkSession.sparkContext.broadcast(
            indexing.fit(documents, text)
        )

        def pool_word_vectors(texts: pa.Array) -> pa.Array:
            embeddings = indexing.pool(word_vectors.value, texts)
            return to_list_array(
                np.arange(len(texts) + 1) * indexing.n_pooled, embeddings.ravel()
            )

        valid_labels_df = labels.filter(
            F.col(label).isin(0, 1) & F.col(key).isNotNull()
        )
        sample_df = (
            valid_labels_df.groupBy(F.col(key).alias("key"))
            .agg(F.min(label).cast("int").alias("label"))
            .orderBy(random_long("quality sample", indexing.seed, "key"), "key")
            .limit(max_labelled_rows)
        )
        train_table = (
            documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .join(F.broadcast(sample_df), "key")
            .select(
                "key",
                "label",
                make_text_udf(pool_word_vectors, "array<float>")("text").alias(
                    "pooled"
                ),
            )
            .distinct()
            .orderBy("key", "pooled")
            .limit(max_labelled_rows)
            .toArrow()
        )
        features = (
            flatten_lists(train_table["pooled"])[1]
            .to_numpy()
            .reshape(-1, indexing.n_pooled)
            .astype(np.float64)
        )
        return cls(
            indexing,
            word_vectors,
            MLPClassifier.fit(
                features, train_table["label"].to_numpy(), n_hidden, indexing.seed
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the calibrated probability of label 1 for the full text. Null or blank texts score 0."""

        def score_quality(texts: pa.Array) -> pa.Array:
            embeddings = self.indexing.pool(self.word_vectors.value, texts)
            return pa.array(
                np.where(
                    embeddings.any(axis=1), self.network.probabilities(embeddings), 0.0
                )
            )

        return make_text_udf(score_quality, "double")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {"word_vectors": self.word_vectors.value, **asdict(self.network)}
        temperature = arrays.pop("temperature")
        save_arrays(
            spark,
            path,
            "quality",
            arrays,
            indexing=asdict(self.indexing),
            temperature=temperature,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        arrays, settings = load_arrays(spark, path, "quality")
        word_vectors = spark.sparkContext.broadcast(arrays.pop("word_vectors"))
        network = MLPClassifier(**arrays, temperature=settings["temperature"])
        return cls(RandomIndexing(**settings["indexing"]), word_vectors, network)
