"""Job configuration classes, defaults, and JSON overrides."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from typing import Any

from moodmill.models.tuning import get_algorithm, expand_values
from moodmill.operators.profiling import FEATURE_ROLES
from moodmill.operators.vocabulary import ALL_UNIGRAMS_CONFIG, VocabularyConfig

Grid = Mapping[str, Sequence[Any]]

CHOICES = {
    "missing_values": ("delete", "impute", "none"),
    "impute_strategy": ("mean", "median", "approximate_median", "most_frequent"),
    "booleans": ("category", "flag"),
    "cat2num": ("ordinal", "one_hot"),
    "scaling": ("min_max", "max_abs", "standard", "normalizer", "none"),
    "tokenizer": ("clean", "plain", "unaccented", "linguistic"),
    "lemmatization": ("lem", "stem", "none"),
    "text_process": ("tf-idf", "bow", "none"),
    "sampling": ("synthetic", "undersample", "oversample", "smote", "auto", "none"),
}
# Aliases accepted in config files, mapped to their canonical values.
VALUE_ALIASES = {
    "": "none",
    "drop": "delete",
    "oneHot": "one_hot",
    "one-hot": "one_hot",
    "minMax": "min_max",
    "min-max": "min_max",
    "maxAbs": "max_abs",
    "max-abs": "max_abs",
    "generativa": "synthetic",
    "undersampling": "undersample",
    "under": "undersample",
    "oversampling": "oversample",
    "over": "oversample",
    "kNN": "knn",
    "GaussianNB": "gaussian_naive_bayes",
}
# Config section names accepted for each algorithm's hyperparameter grid.
GRID_SECTIONS = {
    "knn": ("knn", "kNN", "knn_config"),
    "decision_tree": ("decision_tree", "decision_tree_config"),
    "random_forest": ("random_forest", "rf_config"),
    "naive_bayes": ("naive_bayes", "nb_config"),
    "gaussian_naive_bayes": ("gaussian_naive_bayes",),
    "logistic_regression": ("logistic_regression", "lr_config"),
}
# Default hyperparameter grids, used unless the config overrides them.
REVIEW_GRIDS = {
    "knn": {"k": [3], "p": [1, 2], "weights": ["uniform", "distance"]},
    "decision_tree": {
        "criterion": ["gini", "entropy"],
        "max_depth": [-1, 4, 8, 1],
        "min_samples_split": [2, 5, 10],
        "min_samples_leaf": [1, 2, 4],
        "max_features": ["sqrt", "log2"],
    },
    "random_forest": {
        "n_estimators": [50, 100, 150],
        "max_depth": [5, 10],
        "min_samples_split": [2, 5, 10],
        "min_samples_leaf": [1, 2, 4],
        "bootstrap": [True, False],
        "max_features": ["sqrt", "log2"],
    },
    "naive_bayes": {"alpha": [0.01, 0.1, 0.5, 1.0], "fit_prior": [True, False]},
    "gaussian_naive_bayes": {},
    "logistic_regression": {"C": [0.01, 0.1, 0.4, 5], "l1_ratio": [0, 0.5, 1]},
}
TABLE_GRIDS = REVIEW_GRIDS | {
    "knn": {"k": [1, 3, 5], "p": [1, 2], "weights": ["uniform", "distance"]},
    "decision_tree": {
        "criterion": ["gini", "entropy"],
        "max_depth": [3, 6, 9],
        "min_samples_split": [2, 5],
    },
}
TOPIC_GRIDS = {
    "lda": {"num_topics": [5], "passes": [10, 20], "iterations": [100]},
    "nmf": {
        "num_topics": [2, 3, 4, 5, 6, 7, 8, 9, 10],
        "passes": [5, 10, 20],
        "iterations": [100],
    },
}


@dataclass(frozen=True)
class PreparationConfig:
    """Preprocessing settings for converting a table to feature vectors.

    `text_columns` are treated as text regardless of cardinality, and `roles` forces a column to be `numeric`,
    `categorical` or `text`. If `missing_category` is set, null is treated as a separate category, and categories are
    indexed before rows with missing values are dropped.
    """

    drop_features: Sequence[str] = ()
    text_columns: Sequence[str] = ()
    roles: Mapping[str, str] = field(default_factory=dict)
    unique_category_threshold: int = 50
    trim_strings: bool = True
    missing_values: str = "delete"
    impute_strategy: str = "mean"
    missing_category: str | None = None
    booleans: str = "category"
    cat2num: str = "ordinal"
    scaling: str = "min_max"
    tokenizer: str = "clean"
    lemmatization: str = "lem"
    text_process: str = "tf-idf"
    terms: VocabularyConfig = VocabularyConfig()
    sampling: str = "none"

    def __post_init__(self) -> None:
        for name, choices in CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"Unknown {name} {getattr(self, name)!r}; choose from {list(choices)}"
                )
        if unknown := sorted(set(self.roles.values()) - set(FEATURE_ROLES)):
            raise ValueError(
                f"Unknown roles {unknown}; choose from {list(FEATURE_ROLES)}"
            )

    def updated(self, settings: Mapping[str, Any]) -> PreparationConfig:
        if unknown := sorted(
            set(settings) - {config_field.name for config_field in fields(self)}
        ):
            raise ValueError(f"Unknown preprocessing settings {unknown}")
        normalised = {
            name: VALUE_ALIASES.get(value, value)
            for name, value in settings.items()
            if name in CHOICES
        }
        terms = replace(self.terms, **settings.get("terms", {}))
        return replace(self, **{**settings, **normalised, "terms": terms})


@dataclass(frozen=True)
class TopicConfig:
    """Topic model type, hyperparameter grids, and the coherence metric (`u_mass` or `c_v`) for model selection."""

    kind: str = "lda"
    text_column: str = "content"
    select_by: str = "u_mass"
    grids: Mapping[str, Grid] = field(default_factory=TOPIC_GRIDS.copy)

    def __post_init__(self) -> None:
        if self.kind not in TOPIC_GRIDS:
            raise ValueError(
                f"Unknown kind of topic model {self.kind!r}; choose from {list(TOPIC_GRIDS)}"
            )
        if self.select_by not in ("u_mass", "c_v"):
            raise ValueError(
                f"Unknown coherence {self.select_by!r}; choose u_mass or c_v"
            )

    def updated(self, settings: Mapping[str, Any]) -> TopicConfig:
        return TopicConfig(
            settings.get("cluster", self.kind),
            settings.get("textClustering", self.text_column),
            settings.get("select_by", self.select_by),
            {
                kind: {**grid, **settings.get(kind, {})}
                for kind, grid in self.grids.items()
            },
        )


def _parse_grid(section: Mapping[str, Any]) -> Grid:
    """Parse a grid from a config section. `pares: false` keeps only odd k; `solver` doesn't apply on Spark."""
    grid = {
        name: values
        for name, values in section.items()
        if name not in ("pares", "solver", "n_neighbors")
    }
    if neighbour_counts := section.get("k", section.get("n_neighbors")):
        grid["k"] = expand_values(
            neighbour_counts, odd_only=not section.get("pares", True)
        )
    return grid


@dataclass(frozen=True)
class JobConfig:
    """Settings for the preparation, training and topic jobs. `estimator` is the name of the scoring metric."""

    preprocessing: PreparationConfig
    algorithm: str
    grids: Mapping[str, Grid]
    estimator: str
    test_size: float
    dev_size: float
    seed: int = 42
    clustering: TopicConfig = field(default_factory=TopicConfig)

    def __post_init__(self) -> None:
        get_algorithm(self.algorithm).combinations(self.grids[self.algorithm])
        if (
            min(self.test_size, self.dev_size) < 0
            or self.test_size + self.dev_size >= 1
        ):
            raise ValueError(
                "test_size and dev_size must be shares that leave rows to train on"
            )

    def updated(self, settings: Mapping[str, Any]) -> JobConfig:
        """Return a copy of this config with overrides from a parsed JSON file applied."""
        scalars = {
            name: settings[name]
            for name in ("estimator", "test_size", "dev_size", "seed")
            if name in settings
        }
        algorithm = settings.get("algorithm", self.algorithm)
        grids = {
            name: _parse_grid(settings[section])
            for name, sections in GRID_SECTIONS.items()
            for section in sections
            if section in settings
        }
        return replace(
            self,
            preprocessing=self.preprocessing.updated(settings.get("preprocessing", {})),
            clustering=self.clustering.updated(settings.get("clustering", {})),
            algorithm=VALUE_ALIASES.get(algorithm, algorithm),
            grids={**self.grids, **grids},
            **scalars,
        )


@dataclass(frozen=True)
class BalanceConfig:
    """Target column for the class balance check, and the percentage below which a class is underrepresented."""

    target: str
    balance_threshold: float = 0.4

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> BalanceConfig:
        """Build the config from the `train` section of a parsed JSON file."""
        section = settings["train"]
        return cls(
            section["target"], section.get("balance_threshold", cls.balance_threshold)
        )


REVIEW_DEFAULTS = JobConfig(
    preprocessing=PreparationConfig(
        drop_features=("review_id", "location", "review_date", "gender"),
        text_columns=("content",),
        sampling="synthetic",
    ),
    algorithm="knn",
    grids=REVIEW_GRIDS,
    estimator="f1_macro",
    test_size=0.15,
    dev_size=0.15,
)
TABLE_DEFAULTS = JobConfig(
    preprocessing=PreparationConfig(
        unique_category_threshold=10,
        trim_strings=False,
        missing_category="nan",
        booleans="flag",
        scaling="standard",
        tokenizer="plain",
        lemmatization="stem",
        terms=ALL_UNIGRAMS_CONFIG,
    ),
    algorithm="decision_tree",
    grids=TABLE_GRIDS,
    estimator="accuracy",
    test_size=0.0,
    dev_size=0.2,
)
