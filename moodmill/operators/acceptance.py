"""Select and deduplicate candidate paraphrases.

Slots are processed in ascending `turn` order. Each accepts its first valid text that no earlier slot accepted,
ignoring case. The rule is sequential, but almost all slots can be resolved in parallel, because almost all texts
are candidates for only one slot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.execution import checkpoint, get_num_tasks, union_all
from moodmill.functions.text import trim, trim_to_empty
from moodmill.operators.balancing import compute_class_deficits
from moodmill.operators.components import connected_components
from moodmill.operators.lookup import salted_join, size_aware_join
from moodmill.operators.sampling import ClassSizes

# Maximum number of synthetic rows per real row in a class, and the length that a valid text must exceed.
MAX_SYNTHETIC_PER_ROW = 2
MAX_STUB_LENGTH = 5
MAX_SERIAL_OFFERS = 200_000


def plan_synthetic_counts(sizes: ClassSizes, cap: int | None = None) -> ClassSizes:
    """Return the number of texts to request per class (its capped deficit), largest class first."""
    deficits = compute_class_deficits(sizes)
    by_size = sorted(sizes, key=lambda name: (-sizes[name], name))
    counts = {
        name: min(deficits[name], MAX_SYNTHETIC_PER_ROW * sizes[name])
        for name in by_size
    }
    return (
        counts
        if cap is None
        else {name: min(count, cap) for name, count in counts.items()}
    )


def clean_paraphrase(answer: str = "answer", source: str = "content") -> Column:
    """Return the trimmed answer, or null if it is too short or equals its source, ignoring case."""
    text = trim(answer)
    return F.when(
        (F.length(text) > MAX_STUB_LENGTH)
        & (F.lower(text) != F.lower(trim_to_empty(source))),
        text,
    )


def wording(text: str = "text") -> Column:
    """Return a compact, case-insensitive deduplication key: the SHA-1 hash of the lowercased text."""
    return F.unhex(F.sha1(F.lower(text)))


def _judge(offers: DataFrame, n_offers: int) -> DataFrame:
    """Flag candidates that are certain to be `accepted` and drop those that are certain to be rejected.

    A slot's first choice is accepted if no earlier slot has that text as a candidate. Once a text is a slot's
    first choice, that slot or an earlier one will accept it, so it can be dropped from all later slots.
    """
    slot_window = Window.partitionBy("turn")
    turn = F.col("turn")
    ranked = offers.withColumn(
        "is_first", F.col("attempt") == F.min("attempt").over(slot_window)
    )
    earliest_turns = ranked.groupBy("wording").agg(
        F.min(turn).alias("earliest"),
        F.min(F.when(F.col("is_first"), turn)).alias("taken_by"),
    )
    return (
        salted_join(ranked, earliest_turns, "wording", ["turn"], n_offers)
        .filter(turn <= F.coalesce("taken_by", turn))
        .withColumn("accepted", F.col("is_first") & (turn == F.col("earliest")))
        .withColumn("is_settled", F.max("accepted").over(slot_window))
        .filter(F.col("accepted") | ~F.col("is_settled"))
        .select(*offers.columns, "accepted")
    )


def _accept_sequentially(offers: DataFrame) -> DataFrame:
    """Return the accepted candidates using a sequential scan. No slot or `wording` key may span partitions."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepted_keys, last_accepted_turn = set(), None
        for batch in batches:
            mask = []
            for turn, key in zip(
                batch["turn"].to_pylist(), batch["wording"].to_pylist()
            ):
                mask.append(turn != last_accepted_turn and key not in accepted_keys)
                if mask[-1]:
                    last_accepted_turn = turn
                    accepted_keys.add(key)
            yield batch.filter(mask)

    return offers.sortWithinPartitions("turn", "attempt").mapInArrow(
        filter_partition, offers.schema
    )


def _resolve_small_conflict_groups(
    offers: DataFrame, n_offers: int
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted candidates of conflict groups that fit in one task, and all candidates of larger groups.

    A conflict group (`contest`) is a connected component of slots that share texts. Each group can be resolved
    independently.
    """
    earliest_turns = offers.groupBy("wording").agg(F.min("turn").alias("rival"))
    edges = salted_join(offers, earliest_turns, "wording", ["turn"], n_offers).select(
        "turn", "rival"
    )
    grouped = offers.join(
        connected_components(edges).toDF("turn", "contest"), "turn", "left"
    )
    grouped = checkpoint(grouped.withColumn("contest", F.coalesce("contest", "turn")))
    large_groups = (
        grouped.groupBy("contest")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > MAX_SERIAL_OFFERS)
    )
    flagged = size_aware_join(grouped, large_groups, "contest", ["turn"], n_offers)
    n_tasks = get_num_tasks(offers.sparkSession, n_offers)
    small_groups = (
        flagged.filter("size is null")
        .repartition(n_tasks, "contest")
        .select(*offers.columns)
    )
    return _accept_sequentially(small_groups), checkpoint(
        flagged.filter("size is not null").select(*offers.columns)
    )


def accept_unique_texts(texts: DataFrame) -> DataFrame:
    """Return the accepted subset of the valid candidate texts (`turn`, `attempt`, `text`).

    Iterative joins resolve as many slots as possible. When progress stalls, independent conflict groups of up to
    `MAX_SERIAL_OFFERS` candidates are resolved in parallel. Only longer conflict chains are processed in serial chunks.
    """
    texts = checkpoint(texts.withColumn("wording", wording()))
    offers = texts.drop("text")
    n_offers = texts.count()
    accepted_dfs = []
    n_after_last_split = math.inf
    while True:
        evaluated = checkpoint(_judge(offers, n_offers))
        accepted_dfs.append(evaluated.filter("accepted").drop("accepted"))
        offers = evaluated.filter("not accepted").drop("accepted")
        n_before, n_offers = n_offers, offers.count()
        if n_offers <= MAX_SERIAL_OFFERS:
            break
        is_stalled = 2 * n_offers > n_before
        if is_stalled and 2 * n_offers <= n_after_last_split:
            resolved, offers = _resolve_small_conflict_groups(offers, n_offers)
            accepted_dfs.append(resolved)
            n_after_last_split = n_offers = offers.count()
        elif is_stalled:
            (last_turn,) = (
                offers.orderBy("turn")
                .limit(MAX_SERIAL_OFFERS)
                .agg(F.max("turn"))
                .first()
            )
            in_chunk = F.col("turn") <= last_turn
            offers = _accept_sequentially(
                offers.filter(in_chunk).repartition(1)
            ).unionByName(offers.filter(~in_chunk))
    all_accepted = union_all(
        [*accepted_dfs, _accept_sequentially(offers.repartition(1))]
    )
    return texts.join(all_accepted, ["turn", "attempt"], "left_semi").drop("wording")
