"""Algorithms for hierarchies and graphs of arbitrary depth, including those with cycles.

Each algorithm joins iteratively and traverses a long chain in a logarithmic number of iterations.
Every iteration is materialized to shared scratch storage, so losing an executor reruns only part of one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import total
from tallyhouse.operators.joins import aggregate_for_skew_join
from tallyhouse.sources.scratch import RollingTable, materialize

# A transitive closure iteration advances multiple hops only if its join output is small, per known path or overall.
_MAX_JOIN_GROWTH = 8
_SMALL_JOIN = 1_000_000


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` until it is null or unknown.

    Returns ``node``, ``end`` (the root), ``steps`` to the root, and ``n_below``, the number of other nodes whose path
    includes this one. ``end`` and ``steps`` are null if the node is on a cycle or leads into one. Node-ancestor pairs
    are never generated, so each iteration processes one row per node regardless of depth.
    """
    paths = _run_pointer_doubling(edges.withColumn("weight", F.lit(0)))
    reaches_cycle = F.col("next").isNotNull()
    counts_by_cycle = aggregate_for_skew_join(
        _with_cycle_label(paths), ["loop"], F.count("*").alias("reached_by")
    )
    cycle_nodes = (
        paths.where(_is_on_cycle())
        .select("node", F.col("lowest").alias("loop"))
        .join(counts_by_cycle, "loop")
    )
    non_cycle_nodes = paths.where(~_is_on_cycle()).select(
        "node",
        F.when(~reaches_cycle, F.col("last")).alias("end"),
        F.when(~reaches_cycle, F.col("length") - 1).cast("int").alias("steps"),
        "reached_by",
    )
    all_nodes = non_cycle_nodes.unionByName(
        cycle_nodes.drop("loop"), allowMissingColumns=True
    )
    return all_nodes.select(
        "node", "end", "steps", (F.col("reached_by") - 1).alias("n_below")
    )


def sum_path_weights(edges: DataFrame) -> DataFrame:
    """Sum the integer ``weight`` along the ``parent`` path of each ``node``, counting every node once.

    Returns ``node``, ``end``, ``steps`` and ``total``. A cyclic path has a total, but its end and steps are null.
    """
    paths = _run_pointer_doubling(edges)
    acyclic_totals = paths.where(F.col("next").isNull()).select(
        "node",
        F.col("last").alias("end"),
        (F.col("length") - 1).cast("int").alias("steps"),
        "total",
    )
    cyclic_paths = paths.where(F.col("next").isNotNull())
    if cyclic_paths.isEmpty():
        return acyclic_totals
    # Turn each cycle node into a root carrying the cycle's total weight, then recompute the paths leading into it.
    cyclic_paths = cyclic_paths.select(
        "node", "lowest", _is_on_cycle().alias("on_loop")
    ).join(edges, "node")
    cycle_nodes = cyclic_paths.where("on_loop")
    cycle_weights = aggregate_for_skew_join(
        cycle_nodes, ["lowest"], F.sum("weight").alias("weight")
    )
    cycle_roots = (
        cycle_nodes.select("node", "lowest")
        .join(cycle_weights, "lowest")
        .select("node", "weight")
    )
    tail_edges = cyclic_paths.where(~F.col("on_loop")).select(
        "node", "parent", "weight"
    )
    cyclic_totals = _run_pointer_doubling(
        tail_edges.unionByName(cycle_roots, allowMissingColumns=True)
    ).select("node", "total")
    return acyclic_totals.unionByName(cyclic_totals, allowMissingColumns=True)


def compute_depths(edges: DataFrame) -> DataFrame:
    """Compute the ``depth`` of each ``node``: the hops along ``parent`` to a root or a cycle node (``on_loop``)."""
    edges = edges.select("node", "parent", F.lit(0).alias("weight"))
    paths = _run_pointer_doubling(edges)
    depth = (F.col("length") - 1).alias("depth")
    depths = paths.where(F.col("next").isNull()).select(
        "node", depth, F.lit(False).alias("on_loop")
    )
    cyclic_paths = paths.where(F.col("next").isNotNull()).select(
        "node", _is_on_cycle().alias("on_loop")
    )
    if cyclic_paths.isEmpty():
        return depths
    acyclic_edges = cyclic_paths.join(edges, "node").withColumn(
        "parent", F.when(~F.col("on_loop"), F.col("parent"))
    )
    return depths.union(
        _run_pointer_doubling(acyclic_edges)
        .select("node", depth)
        .join(cyclic_paths, "node")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of ``source`` to ``target`` edges, with the minimum ``hops`` for each pair.

    A node on a cycle reaches itself. Once all paths of up to n hops are known, each new shortest path of up to n + s
    hops is a path of exactly n hops followed by one of at most s. A stride of s = n doubles the search depth, which
    suits long chains. Around a high-degree node it would generate many duplicates, so s is capped to bound the join.
    """
    new_paths = paths = materialize(
        edges.select("source", "target")
        .dropna()
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    depth = 1
    while stride := _choose_stride(
        frontier := new_paths.where(F.col("hops") == depth), paths
    ):
        suffixes = paths.where(F.col("hops") <= stride).withColumnRenamed(
            "source", "via"
        )
        extended = frontier.select("source", F.col("target").alias("via")).join(
            suffixes, "via"
        )
        shortest = extended.groupBy("source", "target").agg(
            (F.min("hops") + depth).alias("hops")
        )
        new_paths = materialize(shortest.join(paths, ["source", "target"], "left_anti"))
        paths = paths.unionByName(new_paths)
        depth = depth + stride
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected ``source``-``target`` graph with the minimum node in its component.

    Returns ``node`` and ``component`` for every node except that minimum. Uses the alternating large-star/small-star
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), in which the edge count never
    grows. Neighbours are aggregated to their minimum, never collected into a list.
    """
    oriented_edges = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    checkpoint = RollingTable()
    current_edges = checkpoint.advance(
        oriented_edges.where(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpoint.advance(_large_star_step(current_edges))
        current_edges = checkpoint.advance(_small_star_step(current_edges))
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _run_pointer_doubling(edges: DataFrame) -> DataFrame:
    """Run pointer doubling to convergence. Each iteration extends every path with the path of its ``next`` node.

    A row summarizes up to the first 2^k nodes of a path: the ``last`` and ``lowest`` of them, their count (``length``)
    and ``total`` weight, and the ``next`` node, which is null once the path terminates. ``reached_by`` counts the paths
    that include the node so far, and ``landed_on`` flags whether any path had it as ``next``. In the result, only
    cyclic paths have a ``next``, and those pointers cover exactly the nodes on the cycles.
    """
    checkpoint = RollingTable()
    paths = checkpoint.advance(
        edges.select(
            "node",
            F.col("parent").alias("next"),
            F.col("node").alias("last"),
            F.col("node").alias("lowest"),
            F.lit(1).cast("bigint").alias("length"),
            F.col("weight").cast("bigint").alias("total"),
            F.lit(1).cast("bigint").alias("reached_by"),
        )
    )
    previous_counts = None
    while True:
        paths = checkpoint.advance(_pointer_doubling_step(paths))
        convergence_metrics = [
            F.count("*"),
            F.count_if("landed_on"),
            F.count_if("lowered"),
        ]
        n_active, n_referenced, n_min_updates = (
            paths.where(F.col("next").isNotNull()).agg(*convergence_metrics).first()
        )
        if n_active == 0 or (
            previous_counts == (n_active, n_referenced) and n_min_updates == 0
        ):
            return paths
        previous_counts = (n_active, n_referenced)


def _pointer_doubling_step(paths: DataFrame) -> DataFrame:
    active_paths = paths.where(F.col("next").isNotNull())
    incoming_counts = active_paths.groupBy(F.col("next").alias("node")).agg(
        F.try_sum("reached_by").alias("arrivals")
    )
    current_paths = paths.join(incoming_counts, "node", "left").alias("here")
    has_next = F.col("here.next").isNotNull() & F.col("there.node").isNotNull()

    def update_if_has_next(col_name: str, value: Column) -> Column:
        return (
            F.when(has_next, value).otherwise(F.col(f"here.{col_name}")).alias(col_name)
        )

    # Join terminated paths to themselves, since a null join key would shuffle them all to one partition.
    join_key = F.coalesce("here.next", "here.node")
    return current_paths.join(
        paths.alias("there"), join_key == F.col("there.node"), "left"
    ).select(
        "here.node",
        F.when(has_next, F.col("there.next")).alias("next"),
        update_if_has_next("last", F.col("there.last")),
        update_if_has_next("lowest", F.least("here.lowest", "there.lowest")),
        update_if_has_next("length", F.col("here.length") + F.col("there.length")),
        update_if_has_next("total", F.try_add("here.total", "there.total")),
        F.try_add("here.reached_by", F.coalesce("here.arrivals", F.lit(0))).alias(
            "reached_by"
        ),
        F.col("here.arrivals").isNotNull().alias("landed_on"),
        (has_next & (F.col("there.lowest") < F.col("here.lowest"))).alias("lowered"),
    )


def _is_on_cycle() -> Column:
    return F.col("next").isNotNull() & F.col("landed_on")


def _with_cycle_label(paths: DataFrame) -> DataFrame:
    """Return the cyclic paths, each labelled with the minimum node of the cycle it reaches (``loop``)."""
    labels = paths.where(_is_on_cycle()).select(
        F.col("node").alias("next"), F.col("lowest").alias("loop")
    )
    return paths.select("node", "next").join(labels, "next")


def _choose_stride(frontier: DataFrame, paths: DataFrame) -> int:
    """Return the hops to extend the frontier by, or 0 if it can't be extended. Collects one row per power of two."""
    incoming_counts = aggregate_for_skew_join(
        frontier, ["target"], F.count("*").alias("n")
    ).toDF("source", "arrivals")
    hop_buckets = paths.join(incoming_counts, "source", "left").groupBy(
        F.length(F.bin("hops")).alias("band")
    )
    bucket_stats = sorted(
        hop_buckets.agg(F.max("hops"), F.count("*"), total("arrivals")).collect()
    )
    max_join_size = max(
        _MAX_JOIN_GROWTH * sum(n_paths for _, _, n_paths, _ in bucket_stats),
        _SMALL_JOIN,
    )
    stride, join_size = 1, 0
    for _, hops, _, n_joined in bucket_stats:
        join_size += n_joined
        stride = hops if join_size <= max_join_size else stride
    return stride if join_size else 0


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = aggregate_for_skew_join(
        edges, ["high"], F.min("low").alias("lowest")
    ).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(
        aggregate_for_skew_join(edges, ["high"], F.min("low").alias("lowest")), "high"
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has either only edges from larger nodes, or a single edge to a smaller node."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n_edges")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("n_edges") > 1)).isEmpty()
