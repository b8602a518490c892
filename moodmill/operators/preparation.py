"""Convert a mixed-type table into sparse feature vectors, using state fitted on the training rows only."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from moodmill.config import PreparationConfig
from moodmill.execution import checkpoint, run_concurrently, create_local_df
from moodmill.functions.literals import named
from moodmill.functions.numbers import finite_or_null
from moodmill.functions.text import trim_to_null
from moodmill.functions.vectors import entries, sparse_vector, assemble_vector
from moodmill.operators import imputation, profiling, scaling
from moodmill.operators.encoding import UNSEEN_CODE, CategoryEncoder, code_column_name
from moodmill.operators.lookup import LookupTable
from moodmill.operators.profiling import CATEGORICAL, NUMERIC, TEXT
from moodmill.operators.tokens import Tokenizer
from moodmill.operators.vocabulary import Vocabulary
from moodmill.sources import files

FLAG = "flag"
FEATURE_KINDS = {NUMERIC: "numeric", CATEGORICAL: "category", FLAG: "flag"}


def _infer_column_roles(
    train_df: DataFrame, config: PreparationConfig
) -> dict[str, str]:
    configured_roles = {**config.roles, **dict.fromkeys(config.text_columns, TEXT)}
    string_cols = [
        name
        for name in profiling.string_columns(train_df)
        if name not in configured_roles
    ]
    cleaned_df = profiling.trim_strings(train_df) if config.trim_strings else train_df
    n_distinct = profiling.estimate_distinct_counts(
        cleaned_df, string_cols, config.unique_category_threshold
    )

    def resolve_role(name: str) -> str:
        data_type = train_df.schema[name].dataType
        if name in configured_roles:
            return configured_roles[name]
        if isinstance(data_type, BooleanType):
            return FLAG if config.booleans == FLAG else CATEGORICAL
        return profiling.infer_column_role(
            data_type, n_distinct.get(name), config.unique_category_threshold
        )

    return {name: resolve_role(name) for name in train_df.columns}


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Fitted preprocessing state: column roles, imputation values, scaling statistics, encoder, tokenizer and vocabulary.

    Rows must have a unique `id`. Feature vectors hold the terms first, then `plain_features`, then one-hot indicators.
    """

    config: PreparationConfig
    roles: dict[str, str]
    fillers: dict[str, float | str | None] = field(default_factory=dict)
    spreads: dict[str, scaling.ColumnStats] = field(default_factory=dict)
    encoder: CategoryEncoder | None = None
    tokenizer: Tokenizer | None = None
    vocabulary: Vocabulary | None = None

    @classmethod
    def fit_transform(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        is_train: Column,
        config: PreparationConfig,
        word_lists_dir: str | None,
    ) -> tuple[FeaturePreprocessor, DataFrame]:
        """Fit on `columns` of the rows where `is_train` is true, then transform all rows and drop their text columns.

        `word_lists_dir` is the directory of stop words and lemmas. It is not required for a table without text.
        """
        spark = df.sparkSession
        preprocessor = cls(
            config,
            _infer_column_roles(
                df.filter(is_train).select(*map(named, columns)), config
            ),
        )
        typed_df = preprocessor._typed(df)
        if config.missing_values == "impute":
            preprocessor = replace(
                preprocessor,
                fillers=preprocessor._fit_fillers(typed_df.filter(is_train)),
            )
        cleaned_df = preprocessor._without_gaps(typed_df)
        if preprocessor._has_text:
            preprocessor = replace(
                preprocessor,
                tokenizer=Tokenizer.load(
                    spark, word_lists_dir, config.tokenizer, config.lemmatization
                ),
            )
            cleaned_df = checkpoint(
                preprocessor._tokenized(cleaned_df).drop(*preprocessor.columns(TEXT))
            )

        train_df = cleaned_df.filter(is_train)
        encoder_train_df = (
            train_df if config.missing_category is None else typed_df.filter(is_train)
        )
        column_stats, encoder, vocabulary = run_concurrently(
            spark,
            lambda: scaling.fit_column_stats(
                train_df,
                (
                    preprocessor.columns(NUMERIC)
                    if config.scaling in scaling.METHODS
                    else []
                ),
            ),
            lambda: CategoryEncoder.fit(
                encoder_train_df, preprocessor.columns(CATEGORICAL)
            ),
            lambda: (
                Vocabulary.fit(train_df, config.terms)
                if preprocessor._has_text
                else None
            ),
        )
        preprocessor = replace(
            preprocessor, spreads=column_stats, encoder=encoder, vocabulary=vocabulary
        )
        return preprocessor, preprocessor._vectorized(cleaned_df)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `features` and the category codes, and scale numeric columns. Rows with missing values may be dropped."""
        profiling.require_columns(
            df, self.columns(NUMERIC, FLAG, CATEGORICAL, TEXT), "feature columns"
        )
        return self._vectorized(self._tokenized(self._without_gaps(self._typed(df))))

    def spell_out(self, vectors_df: DataFrame, key: str, *extra_cols: str) -> DataFrame:
        """Explode `features` into one row (`key`, `extra_cols`, `kind`, `feature`, `value`) per stored value."""
        plain_feature_rows = (
            {"index": index, "kind": FEATURE_KINDS[self.roles[name]], "feature": name}
            for index, name in enumerate(self.plain_features, self.n_terms)
        )
        names_df = create_local_df(
            vectors_df.sparkSession,
            plain_feature_rows,
            "index int, kind string, feature string",
        )
        if self.vocabulary:
            names_df = names_df.union(
                self.vocabulary.terms.table.select("term_index", F.lit("term"), "term")
            )
        if self._is_one_hot and self.encoder.categories:
            index = F.col("indicator_index") + self.n_terms + len(self.plain_features)
            names_df = names_df.union(
                self.encoder.table().select(index, F.lit("indicator"), "indicator")
            )
        name_lookup = LookupTable.of(names_df, "index")
        entries_df = vectors_df.select(key, *extra_cols, entries("features", "index"))
        return name_lookup.join(entries_df, name_lookup.table, "index", [key]).select(
            key, *extra_cols, "kind", "feature", "value"
        )

    def columns(self, *roles: str) -> list[str]:
        """Return the input columns that have one of `roles`."""
        return [name for name, role in self.roles.items() if role in roles]

    @property
    def plain_features(self) -> list[str]:
        """The columns that each map to a single feature."""
        return self.columns(NUMERIC, FLAG) + (
            [] if self._is_one_hot else self.columns(CATEGORICAL)
        )

    @property
    def n_terms(self) -> int:
        return self.vocabulary.size if self.vocabulary else 0

    @property
    def width(self) -> int:
        return (
            self.n_terms
            + len(self.plain_features)
            + (self.encoder.n_indicators if self._is_one_hot else 0)
        )

    @property
    def _is_one_hot(self) -> bool:
        return self.config.cat2num == "one_hot"

    @property
    def _has_text(self) -> bool:
        return bool(self.columns(TEXT)) and self.config.text_process != "none"

    def _typed(self, df: DataFrame) -> DataFrame:
        """Cast numeric and flag columns to double, and categorical columns to string.

        Missing values become null, or `missing_category` for categorical columns if it is configured.
        """

        def clean_category(name: str) -> Column:
            value = named(name).cast("string")
            cleaned = trim_to_null(value) if self.config.trim_strings else value
            return F.coalesce(cleaned, F.lit(self.config.missing_category))

        numeric_exprs = {
            name: finite_or_null(named(name).try_cast("double"))
            for name in self.columns(NUMERIC, FLAG)
        }
        return df.withColumns(
            numeric_exprs
            | {name: clean_category(name) for name in self.columns(CATEGORICAL)}
        )

    def _fit_fillers(self, train_df: DataFrame) -> dict[str, float | str | None]:
        numeric_fill_values, flag_fill_values, category_fill_values = run_concurrently(
            train_df.sparkSession,
            partial(
                imputation.numeric_fillers,
                train_df,
                self.columns(NUMERIC),
                self.config.impute_strategy,
            ),
            partial(
                imputation.numeric_fillers,
                train_df,
                self.columns(FLAG),
                "most_frequent",
            ),
            partial(imputation.category_fillers, train_df, self.columns(CATEGORICAL)),
        )
        return numeric_fill_values | flag_fill_values | category_fill_values

    def _without_gaps(self, df: DataFrame) -> DataFrame:
        if self.config.missing_values == "delete":
            not_null_conditions = (
                named(name).isNotNull()
                for name in self.columns(NUMERIC, FLAG, CATEGORICAL)
            )
            return df.filter(reduce(operator.and_, not_null_conditions, F.lit(True)))
        return df.withColumns(
            {
                name: F.coalesce(named(name), F.lit(value))
                for name, value in self.fillers.items()
            }
        )

    def _tokenized(self, df: DataFrame) -> DataFrame:
        if not self._has_text:
            return df
        return self.tokenizer.tokenize(
            df, "id", F.concat_ws(" ", *map(named, self.columns(TEXT)))
        )

    def _vectorized(self, df: DataFrame) -> DataFrame:
        if self.vocabulary:
            df = self.vocabulary.vectorize(df, "id", self.config.text_process)
        else:
            df = df.withColumn("features", assemble_vector([]))
        if self.config.scaling == "normalizer":
            df = scaling.l2_normalise(df, self.columns(NUMERIC))
        df = self.encoder.encode(
            scaling.scale_columns(df, self.spreads, self.config.scaling), "id"
        )
        if not self.columns(NUMERIC, FLAG, CATEGORICAL):
            # With no expression in between, Spark runs tokenisation, term weighting and prediction in one Python worker.
            return df

        # Missing values that were neither dropped nor imputed are treated as 0 or as an unseen category.
        codes = {
            name: F.coalesce(named(code_column_name(name)), F.lit(UNSEEN_CODE))
            for name in self.columns(CATEGORICAL)
        }
        plain_values = [
            codes.get(name, F.coalesce(named(name), F.lit(0.0)))
            for name in self.plain_features
        ]
        one_hot_offset = self.n_terms + len(plain_values)
        indices = [
            F.col("features.indices"),
            F.lit(list(range(self.n_terms, one_hot_offset))),
        ]
        values = [
            F.col("features.values"),
            F.array(*plain_values).cast("array<double>"),
        ]
        if self._is_one_hot:
            one_hot_indices = (
                one_hot_offset + self.encoder.indicator_index(name, code)
                for name, code in codes.items()
            )
            indices.append(F.array_compact(F.array(*one_hot_indices)))
            values.append(F.array_repeat(F.lit(1.0), F.size(indices[-1])))
        return df.withColumn(
            "features", sparse_vector(F.concat(*indices), F.concat(*values))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state to a new directory. The metadata file is written last and marks the save as complete."""
        writers = [partial(self.encoder.save, f"{path}/categories")]
        if self._has_text:
            writers += [
                partial(self.vocabulary.save, f"{path}/vocabulary"),
                partial(self.tokenizer.save, path),
            ]
        run_concurrently(spark, *writers)
        metadata = {
            "config": asdict(self.config),
            "roles": self.roles,
            "fillers": self.fillers,
            "spreads": self.spreads,
        }
        files.write_json(spark, f"{path}/preparation.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeaturePreprocessor:
        """Load a preprocessor written by `save`."""
        metadata = files.read_json(
            spark, f"{path}/preparation.json", "the saved preparation state"
        )
        config = PreparationConfig().updated(metadata["config"])
        column_stats = {
            name: scaling.ColumnStats(*statistics)
            for name, statistics in metadata["spreads"].items()
        }
        preprocessor = cls(config, metadata["roles"], metadata["fillers"], column_stats)
        loaders = {
            "encoder": partial(
                CategoryEncoder.load,
                spark,
                f"{path}/categories",
                preprocessor.columns(CATEGORICAL),
            )
        }
        if preprocessor._has_text:
            loaders["tokenizer"] = partial(
                Tokenizer.load, spark, path, config.tokenizer, config.lemmatization
            )
            loaders["vocabulary"] = partial(
                Vocabulary.load, spark, f"{path}/vocabulary", config.terms
            )
        return replace(
            preprocessor,
            **dict(zip(loaders, run_concurrently(spark, *loaders.values()))),
        )
