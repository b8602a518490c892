"""Language identification using string kernels (Ionescu, Popescu and Cahill 2016).

The blended-spectrum presence kernel counts the character n-grams shared by two texts, up to a maximum length,
normalized so that self-similarity is 1. Each text is represented by its kernel values against a small set of
landmark texts (the Nystroem method) and classified with one-vs-rest kernel ridge regression.
N-grams are hashed into a fixed number of slots, so a batch of texts is a binary matrix and kernels are matrix products.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.arrays import to_dense_matrix, to_list_array
from moodmill.execution import broadcasting, checkpoint, collect_bounded
from moodmill.functions.hashing import SEED, random_fraction
from moodmill.functions.literals import lookup_by_class
from moodmill.llm.saving import load_arrays, save_arrays
from moodmill.llm.texts import (
    decode,
    encode_utf8,
    make_normalization_table,
    make_text_udf,
)

UNDETERMINED = "und"
NORMALIZATION_TABLE = make_normalization_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)
MAX_LANGUAGES = 1_000
MATRIX_CELLS_PER_STEP = 2**21
# Multiplicative hashing constant for n-grams: an odd number close to 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_EXACT_FLOAT_INT = 2**23


@dataclass(frozen=True)
class NgramFeaturizer:
    """Hashes the n-grams of 1 to `longest` code points in lowercased text, treating ASCII non-letters as spaces."""

    longest: int = 4
    slot_bits: int = 15

    @property
    def n_slots(self) -> int:
        return 2**self.slot_bits

    @property
    def rows_per_step(self) -> int:
        return max(MATRIX_CELLS_PER_STEP // self.n_slots, 1)

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean (texts, slots) matrix of n-gram presence in each full text. Texts without letters are all false."""
        matrix = np.zeros((len(texts), self.n_slots), dtype=bool)
        for row, text_bytes in zip(matrix, encode_utf8(texts)):
            text = decode(text_bytes.translate(NORMALIZATION_TABLE))
            if any(map(str.isalpha, text)):
                code_points = np.frombuffer(
                    f" {text.lower()} ".encode("utf-32-le"), np.uint32
                )
                hashes = np.ones(len(code_points) + 1, dtype=np.uint32)
                for offset in range(self.longest):
                    hashes = (hashes[:-1] + code_points[offset:]) * HASH_MULTIPLIER
                    row[(hashes >> (32 - self.slot_bits)).astype(np.intp)] = True
        return matrix


def kernel_matrix(presence: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the pairwise kernel between the rows of two presence matrices."""
    shared_counts = (
        presence.astype(np.float32, copy=False)
        @ landmarks.astype(np.float32, copy=False).T
    )
    return shared_counts / _row_norms(presence) / _row_norms(landmarks).T


def _row_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt([[max(np.count_nonzero(row), 1)] for row in presence])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier holding the language labels and a (slots, languages) regression weight matrix.

    The weight matrix is the product of the landmarks and their coefficients. Precomputing it gives the same
    outputs as evaluating the kernels, at a much lower cost.
    """

    spectrum: NgramFeaturizer
    languages: tuple[str, ...]
    weights: Broadcast

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        *,
        text: str = "text",
        language: str = "lang",
        spectrum: NgramFeaturizer = NgramFeaturizer(),
        n_landmarks: int = 256,
        ridge: float = 0.01,
        max_labelled_rows: int = 6_000,
        seed: int = SEED,
    ) -> LanguageIdentifier:
        """Fit on at most `max_labelled_rows` distinct texts, sampled by hash and roughly balanced across languages.

        The first `n_landmarks` sampled rows are used as landmarks. Rows with a null language or no letters are
        ignored. If no rows remain, the model has no languages and classifies every text as undetermined.
        """
        spark = documents.sparkSession
        labelled_df = documents.select(
            F.col(text).alias("text"), F.col(language).cast("string").alias("language")
        )
        sample_df, sample_keys = _balanced_sample(
            labelled_df.dropna(subset="language"), max_labelled_rows, seed
        )
        if not sample_keys:
            return cls(
                spectrum,
                (),
                spark.sparkContext.broadcast(
                    np.zeros((spectrum.n_slots, 0), np.float32)
                ),
            )

        landmarks = _build_landmarks(
            sample_df.filter(F.col("draw") <= sample_keys[:n_landmarks][-1]), spectrum
        )
        sample_kernels, labels = _compute_sample_kernels(sample_df, spectrum, landmarks)
        languages, label_ids = np.unique(labels, return_inverse=True)
        coefficients = _solve_ridge(
            sample_kernels,
            kernel_matrix(landmarks, landmarks),
            np.eye(len(languages))[label_ids],
            ridge,
        )
        weights = landmarks.T.astype(np.float32) @ (
            coefficients / _row_norms(landmarks)
        ).astype(np.float32)
        # Quantize to integer values so that sums are exact and scores do not depend on batching.
        weights = np.round(
            weights * (MAX_EXACT_FLOAT_INT / np.abs(weights).sum(axis=0).max())
        )
        return cls(spectrum, tuple(languages), spark.sparkContext.broadcast(weights))

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the predicted `language` of the full text and a `score` from 0 to 1.

        The score is that language's share of all positive regression outputs. Ties are broken by the code point
        order of the labels. Null texts and texts without letters return `und` with a score of 0.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def identify_language(texts: pa.Array) -> pa.Array:
            presence = self.spectrum.presence(texts)
            outputs = (presence.astype(np.float32) @ self.weights.value).astype(
                np.float64
            )
            label_ids = np.column_stack(
                [outputs, np.where(presence.any(axis=1), -np.inf, np.inf)]
            ).argmax(axis=1)
            scores = outputs.max(axis=1, initial=0) / np.maximum(
                outputs.clip(0).sum(axis=1), 1
            )
            return pa.StructArray.from_arrays(
                [labels.take(label_ids), scores], ["language", "score"]
            )

        result_type = "struct<language: string, score: double>"
        return make_text_udf(
            identify_language, result_type, self.spectrum.rows_per_step
        )(text)

    def accepts(self, text: Column | str, min_score: float) -> Column:
        """Return whether the text is classified as a known language with a score of at least `min_score`."""
        prediction = self.identify(text)
        return (prediction["language"] != UNDETERMINED) & (
            prediction["score"] >= min_score
        )

    def save(self, spark: SparkSession, path: str) -> None:
        settings = {"spectrum": asdict(self.spectrum), "languages": self.languages}
        save_arrays(
            spark, path, "languages", {"weights": self.weights.value}, **settings
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        arrays, settings = load_arrays(spark, path, "languages")
        weights = spark.sparkContext.broadcast(arrays["weights"])
        return cls(
            NgramFeaturizer(**settings["spectrum"]),
            tuple(settings["languages"]),
            weights,
        )


def _balanced_sample(
    labelled_df: DataFrame, max_rows: int, seed: int
) -> tuple[DataFrame, list[float]]:
    """Return the rows with the lowest random sample keys (`draw`), along with those keys in ascending order.

    Keys are scaled by each language's row count to balance the sample across languages.
    """
    counts = dict(
        collect_bounded(
            labelled_df.groupBy("language").count(), MAX_LANGUAGES, "languages"
        )
    )
    sample_key = random_fraction(
        "language sample", seed, "text", "language"
    ) * lookup_by_class(F.col("language"), counts, "bigint")
    keyed_df = labelled_df.withColumn("draw", sample_key).filter(
        F.col("text").rlike(r"\p{L}")
    )
    sample_keys = (
        keyed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()["draw"]
        .to_pylist()
    )
    return (
        checkpoint(
            keyed_df.filter(
                F.col("draw") <= max(sample_keys, default=-1.0)
            ).dropDuplicates(["draw"])
        ),
        sample_keys,
    )


def _build_landmarks(df: DataFrame, spectrum: NgramFeaturizer) -> np.ndarray:
    def pack_presence(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in np.packbits(spectrum.presence(texts), axis=1)]
        )

    packed_df = df.select(
        "draw",
        make_text_udf(pack_presence, "binary", spectrum.rows_per_step)("text").alias(
            "bits"
        ),
    )
    bits = b"".join(packed_df.toArrow().sort_by("draw")["bits"].to_pylist())
    return (
        np.unpackbits(np.frombuffer(bits, np.uint8))
        .reshape(-1, spectrum.n_slots)
        .view(bool)
    )


def _compute_sample_kernels(
    sample_df: DataFrame, spectrum: NgramFeaturizer, landmarks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the sample-to-landmark kernel matrix on the executors and return it with the language labels."""
    with broadcasting(sample_df.sparkSession, landmarks) as broadcast_landmarks:

        def compute_kernels(texts: pa.Array) -> pa.Array:
            kernels = kernel_matrix(spectrum.presence(texts), broadcast_landmarks.value)
            return to_list_array(
                np.arange(len(texts) + 1) * kernels.shape[1], kernels.ravel()
            )

        kernels_col = make_text_udf(
            compute_kernels, "array<double>", 4 * spectrum.rows_per_step
        )("text")
        table = (
            sample_df.select("draw", "language", kernels_col.alias("kernels"))
            .toArrow()
            .sort_by("draw")
        )
    return to_dense_matrix(table["kernels"]), table["language"].to_numpy()


def _solve_ridge(
    sample_kernels: np.ndarray,
    landmark_kernels: np.ndarray,
    targets: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit landmark coefficients by ridge regression on Nystroem features.

    Near-zero eigenvalues, which come from redundant landmarks, are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernels)
    mask = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, mask] / np.sqrt(eigenvalues[mask])
    features = sample_kernels @ whitening
    return whitening @ np.linalg.solve(
        features.T @ features + ridge * np.eye(mask.sum()), features.T @ targets
    )
