"""Exact Jaccard similarity self-join on the word shingles of documents, using parity sketches.

The sketches of similar sets differ in at most ``slack`` cells (see ``parity``), and sketches have more cells than that.

1. A document with more than ``slack`` cells unique to it can't have a match. A single count over all cells prunes
   most of the corpus this way, regardless of shared boilerplate. Pruned texts are sketched once and never
   shuffled.
2. The remaining sets are deduplicated, keeping one representative each.
3. By the pigeonhole principle, matching sets share one of their ``slack + 1`` rarest cells. For each of these cells, a
   representative joins the group of the first row containing it (the hub), so every matching pair shares a group.
4. Groups are split into tiles of bounded size. Within a tile, Hamming distance filters out most pairs and the rest are
   verified against the full sets. Candidate pairs are never written or shuffled.

Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles are compared by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts, release_memory, limit_arrow_batch_size
from tallyhouse.llm.parity import EDGE_SCHEMA, SKETCH_SCHEMA, JaccardSimilarity
from tallyhouse.operators.bloom import apply_bloom_filter, may_match
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.lookups import join_lookup, with_group_aggregates
from tallyhouse.sources.scratch import RollingTable, materialize, eager_shuffle_cleanup

# Fixed overhead that each set adds to a tile's load on top of its shingles. Caps the number of tiny sets per tile.
_LOAD_PER_SET = 100


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Only the pairs needed to determine the components are compared. A group too large for one tile first goes through
    two rounds of random bucketing, which connects large clusters of near-duplicates in linear time. Then only its
    outliers, the members outside its largest component, are compared with all other members.

    A text with fewer than ``width`` words is a single shingle. A null or empty text has no shingles and matches
    nothing. Texts are not truncated, and ``threshold`` is inclusive. There is one output row per input row: rows that
    share an id form one document with the edges of all their texts, and a row with a null id has no component. Other
    columns are ignored, and empty input gives empty output.
    """
    with eager_shuffle_cleanup(docs.sparkSession), limit_arrow_batch_size(
        docs.sparkSession
    ):
        return RollingTable().advance(
            docs,
            partial(
                _compute_clusters, _build_similarity(width, threshold), tile_shingles
            ),
        )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = 250_000,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its representative.

    Returns two DataFrames. The first has pairs of representatives (``source`` is the lower id, ``target`` the higher)
    and their ``similarity``. The second maps each ``doc_id`` that has shingles to its ``representative``, the lowest id
    with the same set. Inputs are handled as in ``cluster_near_duplicates``.
    """
    similarity = _build_similarity(width, threshold)
    sets = _build_candidate_sets(docs, similarity)
    members = _group_members(sets, tile_shingles)
    tiled = members.select(
        "hub",
        "row",
        "doc_id",
        F.inline(
            _tiles_for_bucket(_hash_bucket(0), F.col("n_tiles"), F.col("n_tiles"))
        ),
    )
    edges = _tiles(tiled, sets).applyInArrow(
        lambda tile: similarity.all_links(tile), EDGE_SCHEMA
    )
    pairs = edges.select(
        F.least("source", "target"), F.greatest("source", "target"), "similarity"
    ).distinct()
    pruned = sets.where(
        "digest IS NULL AND n_shingles > 0 AND doc_id IS NOT NULL"
    ).select("doc_id", "doc_id")
    return pairs.toDF(*edges.columns), _assign_representatives(sets).union(pruned).toDF(
        "doc_id", "representative"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each cluster found by ``cluster_near_duplicates``.

    If several rows share that id, the one with the longest text is kept. Ties are broken by a hash of the text so that
    a retried task keeps the same text. Rows with a null id belong to no cluster and are dropped.
    """
    clusters = cluster_near_duplicates(docs, width, threshold).dropna(subset=["doc_id"])
    id_counts = clusters.groupBy(
        "doc_id", F.expr("doc_id = component_id AS is_kept")
    ).count()
    duplicate_ids = materialize(id_counts.where("count > 1 OR NOT is_kept"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).dropna(subset=["doc_id"])
    # Shuffle only the rows that might be dropped.
    may_be_duplicate = may_match(rows, duplicate_ids, ["doc_id"])
    candidates = rows.where(may_be_duplicate).join(
        duplicate_ids.where("NOT is_kept"), "doc_id", "left_anti"
    )
    sort_key = F.struct(F.octet_length("row.text"), F.xxhash64("row.text"))
    return (
        rows.where(~may_be_duplicate)
        .union(candidates.groupBy("doc_id").agg(F.max_by("row", sort_key)))
        .select("row.*")
    )


def _build_similarity(width: int, threshold: float) -> JaccardSimilarity:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive and the threshold above 0 and at most 1"
        )
    return JaccardSimilarity(width, Fraction(threshold).limit_denominator(10**6))


def _compute_clusters(
    similarity: JaccardSimilarity, tile_shingles: int, docs: DataFrame
) -> DataFrame:
    sets = _build_candidate_sets(docs, similarity)
    members = _group_members(sets, tile_shingles)

    def find_spanning_edges(tiled: DataFrame) -> DataFrame:
        return (
            _tiles(tiled, sets)
            .applyInArrow(lambda tile: similarity.spanning_links(tile), EDGE_SCHEMA)
            .drop("similarity")
        )

    random_tiles = F.transform(
        F.sequence(F.lit(1), F.least("n_tiles", F.lit(2))),
        lambda seed: _tile(seed, _hash_bucket(seed)),
    )
    bucketed = members.select(
        "hub", "row", F.col("doc_id").alias("label"), F.inline(random_tiles)
    )
    duplicate_edges = _assign_representatives(sets).toDF("source", "target")
    components = connected_components(
        find_spanning_edges(bucketed).unionByName(duplicate_edges)
    )
    large_group_members = members.where(F.col("n_tiles") > 1)
    if not large_group_members.isEmpty():
        outlier_edges = find_spanning_edges(
            _build_outlier_tiles(large_group_members, components, tile_shingles)
        )
        components = connected_components(
            outlier_edges.unionByName(components.toDF("source", "target"))
        )
    return _with_component_label(sets, components).select(
        "doc_id", "n_shingles", F.col("label").alias("component_id")
    )


def _build_candidate_sets(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Assign each document a ``row`` id. Only those that may have a match keep their shingles and unpruned sketches."""

    def is_candidate(sketch: Column) -> Column:
        n_unique_cells = F.coalesce(F.col("own_cells")[sketch["band"]], F.lit(0))
        return F.col("doc_id").isNotNull() & (n_unique_cells <= sketch["slack"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketch_col = map_texts("text", lambda: similarity.sketch, SKETCH_SCHEMA)
    counts = materialize(_count_unique_cells(texts, similarity))
    pruned = counts.where("is_cleared").select("doc_id", "n_shingles")
    candidates = counts.where("NOT is_cleared")
    # The counts grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    with_counts = apply_bloom_filter(texts, candidates, ["doc_id"]).join(
        counts.hint("shuffle_hash"), "doc_id", "left"
    )
    rows = with_counts.where("is_cleared IS NOT TRUE").select(
        "doc_id", "own_cells", F.inline(F.array(sketch_col))
    )
    rows = rows.withColumn("sketches", F.filter("sketches", is_candidate)).drop(
        "own_cells"
    )
    rows = rows.withColumn(
        "shingles", F.when(F.size("sketches") > 0, F.col("shingles"))
    )
    rows = rows.unionByName(pruned, allowMissingColumns=True)
    return materialize(
        rows.withColumns(
            {
                "digest": F.unhex(F.md5("shingles")),
                "row": F.monotonically_increasing_id(),
            }
        )
    )


def _count_unique_cells(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each id's unique cell count per band, whether it is pruned (``is_cleared``) and, if so, its shingle count.

    Nearly all cells are unique, so a hash aggregation would hold a task's entire input in memory for almost no
    reduction. Instead, frequent cells are reduced within each slice and the rest are sorted. A duplicate id's counts
    would be summed across its texts, so it gets no counts and is never pruned.
    """

    def init_sketcher() -> Callable:
        release_memory()
        return similarity.census_sketch

    sets = texts.select(
        "doc_id", F.inline(F.array(map_texts("text", init_sketcher, SKETCH_SCHEMA)))
    )
    sketches = sets.select(
        "doc_id",
        "n_shingles",
        F.size("sketches").alias("n_bands"),
        F.inline("sketches"),
    )
    # Cells dominate the row count, so all their metadata except the id is packed into one integer.
    cells = sketches.selectExpr(
        "doc_id",
        "(n_shingles * 64 + n_bands) * 64 + band AS tag",
        "explode(cells) AS cell",
    )
    unique_cells = cells.withColumn(
        "n", F.count("*").over(Window.partitionBy("cell"))
    ).where("n = 1")
    unpack_exprs = (
        "tag DIV 4096 AS n_shingles",
        "tag DIV 64 % 64 AS n_bands",
        "INT(tag % 64) AS band",
    )
    band_counts = (
        unique_cells.groupBy("doc_id", "tag")
        .count()
        .selectExpr("doc_id", "count", *unpack_exprs)
    )
    slack_ratio = (1 - similarity.threshold) / similarity.threshold
    exceeds_slack = F.expr(
        f"count * {slack_ratio.denominator} > least(n_shingles, shiftleft(1L, band)) * {slack_ratio.numerator}"
    )
    id_counts = texts.groupBy("doc_id").agg(F.count("*").alias("n_rows"))
    doc_stats = (
        band_counts.join(id_counts.where("n_rows > 1"), "doc_id", "left_anti")
        .groupBy("doc_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "count"))).alias(
                "own_cells"
            ),
            F.max("n_shingles").alias("n_shingles"),
            (F.count_if(exceeds_slack) == F.max("n_bands")).alias("is_cleared"),
        )
    )
    return (
        id_counts.drop("n_rows")
        .join(doc_stats, "doc_id", "left")
        .fillna(False, "is_cleared")
    )


def _assign_representatives(sets: DataFrame) -> DataFrame:
    """Map each unpruned document to the lowest id with the same shingle set."""
    representative = F.min("doc_id").alias("representative")
    return with_group_aggregates(
        sets.select("digest", "doc_id").dropna(), ["digest"], "doc_id", representative
    ).drop("digest")


def _group_members(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return the representatives in each ``hub`` group, with the number of tiles (``n_tiles``) the group needs."""
    representatives = (
        sets.dropna(subset=["digest"])
        .groupBy("digest")
        .agg(F.min_by("row", "doc_id").alias("row"))
    )
    sketches = sets.join(representatives, "row", "left_semi").select(
        "row", F.inline("sketches")
    )
    suffix_length = (F.size("cells") - F.col("slack") - 1).alias("n_spare")
    cells = (
        sketches.select("row", "band", suffix_length, "cells")
        .withColumn("cell", F.explode("cells"))
        .drop("cells")
    )
    with_counts = with_group_aggregates(
        cells, ["cell"], "row", F.count("*").alias("n"), F.min("row").alias("hub")
    )
    frequency_rank = F.rank().over(
        Window.partitionBy("row", "band").orderBy(F.desc("n"), "cell")
    )
    prefix_cells = (
        with_counts.where("n > 1")
        .withColumn("commonness", frequency_rank)
        .where("commonness > n_spare")
    )

    loads = sets.dropna(subset=["digest"]).select(
        "row", "doc_id", (F.col("n_shingles") + _LOAD_PER_SET).alias("load")
    )
    members = prefix_cells.select("hub", "row").distinct().join(loads, "row")
    size_aggs = F.count("*").alias("n"), F.ceil(F.sum("load") / tile_shingles).alias(
        "n_tiles"
    )
    return materialize(
        with_group_aggregates(members, ["hub"], "row", *size_aggs)
        .where("n > 1")
        .drop("n")
    )


def _build_outlier_tiles(
    members: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame:
    """Build tiles that compare members outside a group's largest component with each other and with that component."""
    labelled = _with_component_label(members.drop("n_tiles"), components)
    loads = labelled.groupBy("hub", "label").agg(F.sum("load").alias("load"))
    main_component = F.max(F.struct("load", "label"))
    n_outlier_buckets = F.ceil(
        (F.sum("load") - main_component["load"]) / tile_shingles
    ).alias("n_stray")
    n_main_buckets = F.ceil(main_component["load"] / tile_shingles).alias("n_main")
    groups = (
        loads.groupBy("hub")
        .agg(main_component["label"].alias("main"), n_outlier_buckets, n_main_buckets)
        .where("n_stray > 0")
    )
    main_bucket = F.col("n_stray") + _hash_bucket(0, "n_main")
    bucket = F.when(F.col("label") == F.col("main"), main_bucket).otherwise(
        _hash_bucket(0, "n_stray")
    )
    tiles = _tiles_for_bucket(
        bucket, F.col("n_stray"), F.col("n_stray") + F.col("n_main")
    )
    return join_lookup(labelled, groups, "hub").select(
        "hub", "row", "label", F.inline(tiles)
    )


def _tiles_for_bucket(
    bucket: Column, n_probe_buckets: Column, n_buckets: Column
) -> Column:
    """Return the tiles for ``bucket``, pairing each of the first ``n_probe_buckets`` with itself and all later ones."""
    paired_buckets = F.sequence(
        F.lit(0),
        F.when(bucket < n_probe_buckets, n_buckets).otherwise(n_probe_buckets) - 1,
    )
    return F.transform(
        paired_buckets,
        lambda other: _tile(
            F.least(bucket, other), F.greatest(bucket, other), other < bucket
        ),
    )


def _tile(first: Column, second: Column, is_guest: Column | bool = False) -> Column:
    return F.struct(
        first.alias("first"), second.alias("second"), F.lit(is_guest).alias("is_guest")
    )


def _tiles(tiled: DataFrame, sets: DataFrame) -> GroupedData:
    tiled = materialize(tiled)
    shingles = apply_bloom_filter(
        sets.select("row", "shingles").dropna(), tiled, ["row"]
    )
    return tiled.join(shingles, "row").groupBy("hub", "first", "second")


def _hash_bucket(seed: Column | int, n_buckets_col: str = "n_tiles") -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "row"), F.col(n_buckets_col))


def _with_component_label(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's current component id as ``label``, defaulting to its own id."""
    joined = df.join(components.toDF("doc_id", "label"), "doc_id", "left")
    return joined.withColumn("label", F.coalesce("label", "doc_id"))
