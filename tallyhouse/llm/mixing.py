"""Mix sources according to target weights, with exact word budgets. Uses only built-in Spark functions.

Each source is put in a deterministic pseudorandom order by hashing ids and texts, then read in full epochs plus one
partial epoch until its budget is reached. Only ids and sizes are sorted. A large source or a heavily duplicated row
spans many range partitions, each summed independently, so no single task holds all of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import word_count
from tallyhouse.operators.lookups import join_lookup
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.sources.scratch import materialize


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin in code point order with null last.

    Returns one row per distinct source, regardless of its document count. Empty input gives empty output.
    """
    numbered = with_row_number(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "place"
    )
    weight = F.get(
        F.lit([float(value) for value in weight_cycle]),
        ((F.col("place") - 1) % len(weight_cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to a mix of ``share`` times the total word count.

    ``weights`` has ``source`` and ``weight`` columns. A source's ``target`` is proportional to its weight, capped at
    ``max_epochs`` times its size, and any excess is redistributed to the other sources by weight. Each source
    contributes its target rounded to whole words.

    Returns ``doc_id``, ``source``, ``size`` (in words), ``source_size``, ``target``, ``epochs`` (full epochs),
    ``extra`` (words in the final partial epoch), ``taken`` (total words) and ``draw`` (sort key within the source).

    A null or empty text has size 0 and contributes nothing. A null source is treated like any other. Sources without a
    positive weight contribute nothing, and multiple weights for a source are summed. Every row counts, including those
    with null or duplicate ids. Only duplicate rows tie on the sort key, so results are deterministic. Other columns
    are ignored, and empty input gives empty output.
    """
    word_counts = docs.select(
        _group(), _draw(seed), "doc_id", word_count().alias("size")
    )
    sizes = materialize(word_counts.withColumn("origin", F.spark_partition_id()))
    targets = _compute_source_targets(sizes, weights, share, max_epochs)
    allocated = _allocate_remainder(
        sizes.repartitionByRange("group", "draw", "origin").drop("origin"), targets
    )
    words_taken = (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken")
    return allocated.select(
        "doc_id",
        "group.source",
        "size",
        "source_size",
        "target",
        "epochs",
        "extra",
        words_taken,
        "draw",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row once per epoch it appears in, with the same columns.

    The text that exhausts a source's budget is truncated after the last word that fits. If that row has duplicates,
    only as many as fit the budget are included. Rows without words are dropped. Every other row is resolved from its
    source's cutoff alone, so its text is shuffled only if the cutoff table is too large to broadcast.
    """
    plan = plan_mix(docs, weights, share, max_epochs, seed)
    remainders = plan.groupBy(_group(), "epochs", "draw").agg(
        F.sum("extra").alias("remainder")
    )
    cutoff = F.max(F.when(F.col("remainder") > 0, F.struct("draw", "remainder"))).alias(
        "last"
    )
    cutoffs = materialize(remainders.groupBy("group", "epochs").agg(cutoff))
    rows = docs.where(F.col("text").rlike(r"\S")).select(
        _group(), _draw(seed), F.struct("*").alias("row")
    )
    with_cutoffs = join_lookup(rows, cutoffs, "group")

    n_copies = F.col("epochs") + F.when(
        F.col("draw") < F.col("last.draw"), 1
    ).otherwise(0)
    full_rows = (
        with_cutoffs.where(n_copies > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), n_copies)))
        .select("row")
    )

    text, extra = F.col("row.text"), F.col("extra")
    cutoff_rows = with_cutoffs.where(F.col("draw") == F.col("last.draw")).select(
        "group", "draw", "row"
    )
    allocated = _allocate_remainder(
        cutoff_rows.withColumn("size", word_count(text)),
        cutoffs.select("group", "last.remainder"),
    )
    truncated_text = F.when(
        extra < F.col("size"), _truncate_to_words(text, extra)
    ).otherwise(text)
    return full_rows.union(
        allocated.where(extra > 0).select(
            F.col("row").withField("text", truncated_text)
        )
    ).select("row.*")


def _allocate_remainder(partitioned: DataFrame, budgets: DataFrame) -> DataFrame:
    """Allocate each group's ``remainder`` to its rows in partition order, adding each row's word count as ``extra``."""
    ranges = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    range_sizes = ranges.groupBy("group", "range").agg(F.sum("size").alias("size"))
    offsets = range_sizes.select(
        "group", "range", _cumulative_size_before(["group"], ["range"]).alias("offset")
    )
    running_totals = ranges.withColumn(
        "before", _cumulative_size_before(["group", "range"], ["draw", "size"])
    )
    with_offsets = running_totals.join(
        offsets.join(budgets, "group"), ["group", "range"]
    )
    remaining_budget = F.col("remainder") - F.col("offset") - F.col("before")
    return with_offsets.withColumn(
        "extra", F.greatest(F.least(remaining_budget, F.col("size")), F.lit(0))
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target, and split its budget into full ``epochs`` and a ``remainder`` in words."""
    weight = F.col("weight").cast("double")
    source_weights = (
        weights.where((weight > 0) & ~F.isnan(weight))
        .groupBy(_group())
        .agg(F.sum(weight).alias("weight"))
    )
    source_sizes = sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "group", "left").fillna(0.0, "weight")
    )
    max_words = F.col("source_size") * max_epochs
    target = F.least(
        max_words, F.col("weight") * _solve_words_per_weight(sources, max_words, share)
    )
    budgets = sources.withColumns(
        {"target": target, "budget": F.round(target).cast("bigint")}
    )
    epoch_exprs = (
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS remainder",
    )
    return budgets.selectExpr("`group`", "source_size", "target", *epoch_exprs)


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, share: float
) -> float:
    """Solve for the number of words per unit of weight by water-filling.

    The excess from capped sources is redistributed until no more reach their cap. Only aggregates are collected.
    """
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped), *sums
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (share * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_n_capped = n_capped


def _group() -> Column:
    """Wrap ``source`` in a struct to use it as a null-safe join key."""
    return F.struct("source").alias("group")


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")


def _cumulative_size_before(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    words_with_whitespace = F.regexp_extract_all(text, F.lit(r"\G\s*+\S+"), 0)
    return F.array_join(F.slice(words_with_whitespace, 1, n_words.cast("int")), "")
