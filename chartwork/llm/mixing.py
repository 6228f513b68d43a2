"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual finish time is the
source's cumulative word count through that document, divided by the source's target weight. Sorting by
finish time interleaves the sources so that every segment of the stream has the target proportions. The
stream is then truncated at the total budget. Only ids and sizes are sorted; texts are joined at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    nvl2,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chartwork.llm.frames import (
    pack_row,
    deduplicate_by_doc_id,
    with_prefix_sums,
    unpack_row,
)
from chartwork.llm.words import WHITESPACE_PATTERN, WORD_PATTERN
from chartwork.operators.joins import lookup_join
from chartwork.sources.scratch import materialize, materialize_steps


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan. The ``queue`` column wraps the source in a struct as a null-safe join key.

    ``schedule`` has one row per document occurrence: ``doc_id``, the zero-based ``epoch``, the
    ``position`` of its first word in the stream, and the number of words ``taken``.
    """

    documents: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and total words ``taken``, with its source's size and ``target``."""
        words_taken = self.schedule.groupBy("doc_id").agg(F.sum("taken").alias("taken"))
        joined = lookup_join(
            self.sizes.join(words_taken, "doc_id", "left"), self.targets, "queue"
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "queue.source",
        )

    def stream(self) -> DataFrame:
        """Return one row per document occurrence, with ``text`` truncated to the words taken.

        Sort by ``position`` to read in stream order. The schedule's ``epoch``, ``position`` and ``taken``
        overwrite existing columns with those names.
        """
        occurrences = pack_row(self.documents, "doc_id").join(self.schedule, "doc_id")
        text = col("row.text")
        words_with_whitespace = regexp_extract_all(
            text, lit(rf"\G(?:{WHITESPACE_PATTERN})?+{WORD_PATTERN}"), 0
        )
        truncated_text = concat_ws(
            "", F.slice(words_with_whitespace, 1, col("taken").cast("int"))
        )
        output_text = when(col("is_cut"), truncated_text).otherwise(text).alias("text")
        return unpack_row(
            occurrences, struct(output_text, "epoch", "position", "taken")
        )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of ``budget`` times the corpus word count, allocated to sources by ``weight``.

    Each document is used at most ``max_epochs`` times. Any resulting shortfall is redistributed to the
    other sources by weight. Each source meets its target to the nearest word, truncating at most one of
    its documents. The stream is deterministic for a given ``seed``.

    A null ``source`` is treated as a regular source. Multiple weights for a source are summed, and
    sources without a positive weight are excluded. Texts that are null or have no words are skipped. Rows
    with a null id are neither used nor counted. Rows are deduplicated by id, keeping the maximum text.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget can't be negative and there must be at least one epoch"
        )
    spark = documents.sparkSession
    documents = deduplicate_by_doc_id(documents)
    queue = struct("source").alias("queue")
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast(
        "bigint"
    )
    sizes = materialize(documents.select("doc_id", queue, word_count.alias("size")))
    weights = (
        weights.groupBy(queue)
        .agg(F.sum("weight").cast("double").alias("weight"))
        .filter("weight > 0")
    )
    targets = materialize_steps(
        spark, lambda: _compute_targets(sizes, weights, budget, max_epochs)
    )
    schedule = materialize_steps(
        spark, lambda: _build_schedule(sizes, targets, max_epochs, seed)
    )
    return MixPlan(documents, sizes, targets, schedule)


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: list[float]
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, ordered by code point with nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_prefix_sums(sources, [], [asc_nulls_last("source")], rank=lit(1))
    weight_idx = (col("rank") % len(weight_cycle)).cast("int")
    return ranked.select("source", get(lit(weight_cycle), weight_idx).alias("weight"))


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each queue's ``source_size`` and allocate its ``target`` by weighted water-filling.

    The target is the weight times a common fill level, capped at the source's capacity. With sources
    sorted by capacity per unit weight, assuming that all those after a split point are exhausted gives a
    lower bound on the level. The bound is exact for one split point, so the level is the maximum bound.
    """
    source_size = zeroifnull(F.sum(when(col("doc_id").isNotNull(), col("size"))))
    sources = (
        sizes.groupBy("queue")
        .agg(source_size.alias("source_size"))
        .join(weights, "queue", "left")
    )
    sources = materialize(sources)
    capacity = nvl2("weight", col("source_size") * max_epochs, lit(0))
    weight = col("weight")
    total_words, total_capacity = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum(capacity))
    ).first()

    order = [(capacity / weight).desc(), "queue"]
    prefix_sums = with_prefix_sums(
        sources.filter(weight > 0),
        [],
        order,
        supply_before=capacity,
        weight_before=weight,
    )
    exhausted = total_capacity - col("supply_before") - capacity
    level = prefix_sums.agg(
        F.max((budget * total_words - exhausted) / (col("weight_before") + weight))
    ).first()[0]
    target = least(capacity.cast("double"), weight * (level or 0.0))
    return sources.select("queue", "source_size", target.alias("target"))


def _build_schedule(
    sizes: DataFrame, targets: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    # A quota is a source's target weight in words, so virtual time runs from 0 to 1 over the budget.
    quotas = targets.select(
        "queue", F.round("target").cast("bigint").alias("quota")
    ).filter("quota > 0")
    budget = quotas.agg(zeroifnull(F.sum("quota"))).first()[0]
    occurrences = (
        sizes.filter("doc_id IS NOT NULL AND size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    queued = with_prefix_sums(
        occurrences, ["queue"], ["epoch", "lot", "doc_id"], sent=col("size")
    )

    # Split a document that crosses its source's quota into two segments, so the stream can end between them.
    start = col("sent")
    stop = col("sent") + col("size")
    quota = col("quota")
    split_point = greatest(start, least(stop, quota))
    splits = array(
        *(
            struct((end - begin).alias("taken"), (end / quota).alias("finish"))
            for begin, end in ((start, split_point), (split_point, stop))
        )
    )
    segments = lookup_join(queued, quotas, "queue", "inner").select(
        "doc_id", "epoch", "size", inline(splits)
    )
    segments = materialize(segments.filter("taken > 0"))
    stream = with_prefix_sums(
        segments, [], ["finish", "doc_id", "epoch"], position=col("taken")
    )
    within_budget = stream.filter(col("position") < budget)
    return within_budget.select(
        "doc_id", "epoch", "position", "taken", expr("taken < size AS is_cut")
    )
