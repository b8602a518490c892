"""Classification metrics for any number of experiments at once.

Predictions are reduced to confusion counts in one aggregation; all metrics are derived from that small table.
`group_cols` names the columns that identify an experiment. A group's classes are the labels that occur in it
as either a true or a predicted label. Division by zero returns 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.numbers import safe_divide

CLASS_METRICS = ("precision", "recall", "f1")
SCORERS = (
    "accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
    "f1_micro",
    "f1_weighted",
)


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows (`n_rows`) per `label` and `predicted` pair. Rows with a null label are excluded."""
    labelled_df = predictions.filter(F.col("label").isNotNull())
    return labelled_df.groupBy(*group_cols, "label", "predicted").agg(
        F.count("*").alias("n_rows")
    )


def full_confusion_matrix(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the confusion matrix as (`true_label`, `predicted`, `n_rows`), filling missing cells with 0."""
    cell_key = F.struct("label", "predicted")
    per_group = counts.groupBy(*group_cols).agg(
        F.array_union(F.collect_set("label"), F.collect_set("predicted")).alias(
            "classes"
        ),
        F.map_from_entries(F.collect_list(F.struct(cell_key, "n_rows"))).alias("cells"),
    )
    cells = per_group.withColumn("label", F.explode("classes")).withColumn(
        "predicted", F.explode("classes")
    )
    n_rows = F.coalesce(F.col("cells")[cell_key], F.lit(0))
    return cells.select(
        *group_cols,
        F.col("label").alias("true_label"),
        "predicted",
        n_rows.alias("n_rows"),
    )


def count_rows_where(condition: Column) -> Column:
    """Return an aggregate expression that sums `n_rows` over the confusion counts matching `condition`."""
    return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))


def class_scores(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `support`, `n_predicted`, `n_correct`, `precision`, `recall` and `f1` for each `label`."""
    is_actual = F.col("class") == F.col("label")
    is_predicted = F.col("class") == F.col("predicted")
    totals = (
        counts.withColumn(
            "class", F.explode(F.array_distinct(F.array("label", "predicted")))
        )
        .groupBy(*group_cols, "class")
        .agg(
            count_rows_where(is_actual).alias("support"),
            count_rows_where(is_predicted).alias("n_predicted"),
            count_rows_where(is_actual & is_predicted).alias("n_correct"),
        )
    )
    return totals.withColumnRenamed("class", "label").withColumns(
        {
            "precision": safe_divide("n_correct", "n_predicted"),
            "recall": safe_divide("n_correct", "support"),
            "f1": safe_divide(
                2 * F.col("n_correct"), F.col("support") + F.col("n_predicted")
            ),
        }
    )


def summary_scores(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with `n_scored` and every metric in `SCORERS`."""
    accuracy = F.sum("n_correct") / F.sum("support")
    return (
        class_scores(counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("support").alias("n_scored"),
            accuracy.alias("accuracy"),
            *(F.avg(metric).alias(f"{metric}_macro") for metric in CLASS_METRICS),
            accuracy.alias("f1_micro"),
            (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias(
                "f1_weighted"
            ),
        )
    )


def class_report(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Report precision, recall, F1 and support, with one `entry` per class and per micro, macro and weighted average."""

    def build_contribution(
        entry: Column, weight: Column, source_cols: Sequence[str] = CLASS_METRICS
    ) -> Column:
        values = (
            F.col(source_col).alias(metric)
            for source_col, metric in zip(source_cols, CLASS_METRICS)
        )
        return F.struct(
            entry.alias("entry"), weight.cast("bigint").alias("weight"), *values
        )

    # Every entry is a weighted mean over classes. The micro average equals accuracy, i.e. support-weighted recall.
    contribution_structs = F.array(
        build_contribution(F.col("label").cast("string"), F.lit(1)),
        build_contribution(
            F.lit("micro avg"), F.col("support"), ["recall"] * len(CLASS_METRICS)
        ),
        build_contribution(F.lit("macro avg"), F.lit(1)),
        build_contribution(F.lit("weighted avg"), F.col("support")),
    )
    means = (
        (F.sum(F.col(name) * F.col("weight")) / F.sum("weight")).alias(name)
        for name in CLASS_METRICS
    )
    contributions = class_scores(counts, group_cols).select(
        *group_cols, "support", F.inline(contribution_structs)
    )
    return contributions.groupBy(*group_cols, "entry").agg(
        *means, F.sum("support").alias("support")
    )
