"""SMOTE oversampling: interpolate synthetic rows between same-class neighbours (Chawla et al., 2002)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.execution import checkpoint
from moodmill.functions.hashing import SEED, random_fraction, random_index, random_long
from moodmill.functions.vectors import interpolate
from moodmill.operators.balancing import compute_class_deficits
from moodmill.operators.lookup import salted_join
from moodmill.operators.neighbours import EUCLIDEAN, NeighbourSearch, searchable
from moodmill.operators.sampling import ClassSizes, sample_with_replacement

N_NEIGHBOURS = 5


def generate_synthetic_rows(
    df: DataFrame,
    width: int,
    sizes: ClassSizes,
    k: int = N_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate enough rows to bring each class up to the majority class size, skipping single-row classes.

    `df` has `id`, `label` and `features`. Synthetic row `j` of a class gets a new `id` and is interpolated by a random
    fraction `gap` from a random row (`base_id`) to a random one of its k nearest same-class rows (`neighbour_id`).

    If `df` has a `fold` column, neighbours come from the base row's fold, which the synthetic row inherits. A base
    row with no neighbours in its fold is duplicated.
    """
    deficits = {
        name: deficit
        for name, deficit in compute_class_deficits(sizes).items()
        if deficit and sizes[name] > 1
    }
    group_cols = ["label", "fold"] if "fold" in df.columns else ["label"]
    minority_df = df.select("id", *group_cols, "features").filter(
        F.col("label").isin(*deficits)
    )
    vectors_df = minority_df.withColumn("vector", searchable(F.col("features"), width))
    neighbours_df = checkpoint(
        NeighbourSearch.among(vectors_df, k, within=group_cols)
        .find(EUCLIDEAN)
        .drop("vector", "features")
    )

    neighbour_index = random_index(
        F.greatest(F.size("neighbours"), F.lit(1)), "neighbour", seed, "label", "j"
    ).cast("int")
    sampled_df = sample_with_replacement(
        neighbours_df, "label", "id", sizes, deficits, seed
    ).select(
        *group_cols,
        "j",
        F.col("id").alias("base_id"),
        F.coalesce(F.get("neighbours.id", neighbour_index), "id").alias("neighbour_id"),
        random_fraction("gap", seed, "label", "j").alias("gap"),
    )
    # Sample ids only and join the features afterwards, to avoid shuffling vectors before they are needed.
    pairs_df = checkpoint(sampled_df)
    for join_key, output_col in (("base_id", "start"), ("neighbour_id", "end")):
        features_df = minority_df.select(
            F.col("id").alias(join_key), F.col("features").alias(output_col)
        )
        pairs_df = salted_join(
            pairs_df, features_df, join_key, ["j"], sum(deficits.values())
        )
    return pairs_df.select(
        random_long("synthetic row", seed, "label", "j").alias("id"),
        *group_cols,
        interpolate(F.col("start"), F.col("end"), F.col("gap")).alias("features"),
        "j",
        "base_id",
        "neighbour_id",
        "gap",
    )


def smote(df: DataFrame, width: int, sizes: ClassSizes, seed: int = SEED) -> DataFrame:
    """Union the original rows, whose `j` is null, with the output of `generate_synthetic_rows`."""
    return df.unionByName(
        generate_synthetic_rows(df, width, sizes, seed=seed), allowMissingColumns=True
    )
