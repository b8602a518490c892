"""Mix sources to target weights with systematic sampling, using only DataFrame operations.

Each document has an expected copy count of `target / source size`. The sampler computes a running total of these
counts per source, adds one random offset, and emits a copy for each integer that the document's interval crosses.
The actual count is therefore the expected count rounded down or up. Documents are sorted by size, so rounding errors
cancel and each source deviates from its target by less than the size of its largest document.

Neither a source's documents nor the list of sources must fit in one task, so sources can be as granular as web hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.execution import checkpoint
from moodmill.functions.hashing import SEED, random_fraction, random_long
from moodmill.functions.literals import named
from moodmill.functions.numbers import finite_or_null
from moodmill.operators.lookup import salted_join, size_aware_join
from moodmill.operators.ranking import with_row_index, with_running_totals

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal sums are exact, so sampling does not depend on partitioning or summation order.
DECIMAL_TYPE = "decimal(18, 12)"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to the sources in code point order, nulls last."""
    sources_df = checkpoint(documents.select(F.col(source).alias("source")).distinct())
    sortable_df = sources_df.withColumn(
        "order", F.struct(F.isnull("source").alias("is_null"), "source")
    )
    weight = F.lit([float(weight) for weight in cycle])[F.col("place") % len(cycle)]
    return with_row_index(sortable_df, "order", "place", sources_df.count()).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    key: Column | str = "doc_id",
    text: str = "text",
    source: str = "source",
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = SEED,
) -> DataFrame:
    """Return a sampling plan with `key`, `source`, `size`, `source_size`, `target` and `copies` for each input row.

    The budget, `budget_share` of the total word count, is split across sources in proportion to `weights` (`source`,
    `weight`). Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight.
    Copies are indexed from 0 within each source, and `first_copy` is the index of a document's first copy.

    Null is treated as a regular source. Multiple weights for a source are summed, and a source without a positive,
    finite weight gets a target of 0. Null or blank texts have size 0 and are sampled normally; a source with no words
    yields no copies. Duplicate rows and rows with null keys count as separate documents. Other columns are ignored,
    and an empty input produces an empty plan.
    """
    sizes_df = checkpoint(
        documents.select(
            (F.col(key) if isinstance(key, str) else key).alias("key"),
            _null_safe_join_key(F.col(source)).alias("group"),
            word_count(text).alias("size"),
        )
    )
    n_rows = sizes_df.count()
    targets_df = _compute_source_targets(sizes_df, weights, budget_share, max_epochs)
    expected_copies = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(max_epochs)
    ).cast(DECIMAL_TYPE)
    sortable_df = size_aware_join(
        sizes_df, targets_df, "group", ["key"], n_rows
    ).withColumn(
        "place", F.struct("size", random_long("mix order", seed, "key"), "key")
    )
    cumulative_df = with_running_totals(
        sortable_df, ["group"], "place", {"reached": expected_copies}, n_rows
    )
    interval_end = F.col("reached") + random_fraction("mix offset", seed, "group").cast(
        DECIMAL_TYPE
    )
    first_copy = F.floor(interval_end - expected_copies).cast("bigint")
    plan_df = cumulative_df.withColumns(
        {
            "copies": (F.floor(interval_end) - first_copy).cast("int"),
            "first_copy": first_copy,
        }
    )
    return plan_df.select(
        "key", "group.source", "size", "source_size", "target", "copies", "first_copy"
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    **options,
) -> DataFrame:
    """Resample `documents` according to `plan_mix`, keeping all columns. `options` are forwarded to `plan_mix`.

    The plan excludes the texts, which are shuffled only once, for the join. Rows with the same key, text and source
    are deduplicated and one supplies all their copies. The join is salted to spread hot keys across tasks.
    """
    join_key = F.struct(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.xxhash64(text).alias("text"),
    )
    plan_df = plan_mix(
        documents, weights, key=join_key, text=text, source=source, **options
    )
    sampled_df = checkpoint(
        plan_df.filter("copies > 0").select("key", "copies", "first_copy")
    )
    payload_df = documents.select(
        join_key.alias("key"), F.struct(*map(named, documents.columns)).alias("row")
    )
    joined_df = salted_join(
        sampled_df,
        payload_df.dropDuplicates(["key"]),
        "key",
        ["first_copy"],
        sampled_df.count(),
    )
    return joined_df.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")


def _null_safe_join_key(source: Column) -> Column:
    """Wrap the source in a struct so that nulls match in joins."""
    return F.struct(source.alias("source"))


def _compute_source_targets(
    sizes_df: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Return `group`, `source_size` and `target` for each source, allocating the budget by water-filling.

    Each target is the source's weight times a common water level, up to its cap. Sources reach their caps in order
    of cap / weight. Assuming that exactly the sources before a given one are capped yields a lower bound on the
    level. The bound is tight for one source, so the level is the maximum of these bounds. Running totals in reverse
    order give the weight and size of the remaining uncapped sources.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    source_weights_df = weights.groupBy(
        _null_safe_join_key(F.col("source")).alias("group")
    ).agg(F.sum(weight).alias("weight"))
    sources_df = (
        sizes_df.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights_df, "group", "left")
    )
    sources_df = checkpoint(
        sources_df.withColumn(
            "weight", F.greatest(finite_or_null(weight.cast("double")), F.lit(0.0))
        )
    )
    size_aggs = (
        F.zeroifnull(F.sum(value)) for value in (size, F.when(weight > 0, size))
    )
    n_sources, total_size, eligible_size = sources_df.agg(
        F.count("*"), *size_aggs
    ).first()

    eligible_df = sources_df.filter(weight > 0).withColumn(
        "order", F.struct((-size / weight).alias("room"), "group")
    )
    cumulative_df = with_running_totals(
        eligible_df, [], "order", {"open_size": size, "open_weight": weight}, n_sources
    )
    remaining_budget = total_size * float(budget_share) - (
        eligible_size - F.col("open_size")
    ) * float(max_epochs)
    (level,) = cumulative_df.agg(F.max(remaining_budget / F.col("open_weight"))).first()
    return sources_df.select(
        "group",
        size,
        F.least(size * float(max_epochs), weight * (level or 0.0)).alias("target"),
    )
