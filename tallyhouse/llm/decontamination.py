"""Finding the passages of a benchmark in a training corpus, through its positional index. Built-in functions only.

A benchmark is a table of ``item_id`` and ``text``. Every ``width`` consecutive words of an item are a window, and a
shorter item is one window. Case from A to Z, ASCII punctuation and white space make no difference. One index serves
any number of benchmarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import unique_column_name
from tallyhouse.llm.postings import PostingIndex, normalize_term, extract_words
from tallyhouse.operators.skew import join_skewed
from tallyhouse.sources.scratch import materialize


def find_passages(
    index: PostingIndex, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Every occurrence of every window: ``doc_id``, its word positions ``start`` and ``end``, and ``is_exact``.

    ``item_id`` and ``item_start`` tell the window. With a ``slop``, up to so many other words may have been put into
    it. Inputs are treated as in ``measure_contamination``.
    """
    windows, matches = _search_windows(index, benchmark, width, slop)
    named = join_skewed(
        matches.join(index.documents(), "row"),
        windows,
        ["phrase"],
        "row",
        size=F.lit(1),
    )
    return named.selectExpr(
        "doc_id",
        "start",
        "end",
        "end - start = size(terms) AS is_exact",
        "item_id",
        "item_start",
    )


def measure_contamination(
    index: PostingIndex, benchmark: DataFrame, width: int = 10, slop: int = 0
) -> DataFrame:
    """Each document's ``doc_id``, ``n_words``, the ``n_hit`` of them inside any match, and the sorted ``item_ids``.

    Texts are searched whole, and a word in several matches counts once. A null or empty text has no words, and such an
    item has no window. Every indexed row gives one row, even if its id is null or repeated. Repeated items count once,
    and one without an id hits words but isn't listed. Other columns are ignored, and an empty benchmark hits nothing.
    """
    windows, matches = _search_windows(index, benchmark, width, slop)
    covered = matches.select(
        "row", F.explode(F.sequence("start", F.col("end") - 1)).alias("pos")
    )
    hits = covered.groupBy("row").agg(F.count_distinct("pos").alias("n_hit"))
    holders = matches.select("phrase", "row").distinct()
    sources = windows.select("phrase", "item_id").distinct()
    named = join_skewed(holders, sources, ["phrase"], "row", size=F.lit(1))
    items = named.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    measured = index.documents().join(hits.join(items, "row"), "row", "left")
    return measured.selectExpr(
        "doc_id",
        "n_words",
        "nvl(n_hit, 0) AS n_hit",
        "nvl(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, measures: DataFrame, max_share: float = 0.0
) -> DataFrame:
    """The unchanged rows of ``docs`` but for the ids that have over ``max_share`` of their words hit.

    ``measures`` come from ``measure_contamination``. Rows that share an id, or that have none, stay or go together.
    """
    tainted = unique_column_name(docs, "tainted")
    ids = measures.where(F.col("n_hit") > max_share * F.col("n_words")).select(
        F.col("doc_id").alias(tainted)
    )
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col(tainted)), "left_anti")


def _search_windows(
    index: PostingIndex, benchmark: DataFrame, width: int, slop: int
) -> tuple[DataFrame, DataFrame]:
    """The windows and their matches. Equal windows have one ``phrase`` key and are looked up once."""
    if width < 1:
        raise ValueError("A window must have at least one word")
    items = benchmark.select(
        "item_id",
        F.transform(extract_words("text"), lambda word: normalize_term(word)).alias(
            "words"
        ),
    )
    last_start = F.greatest(F.size("words") - width, F.lit(0))
    placed = items.where(F.size("words") > 0).withColumn(
        "item_start", F.explode(F.sequence(F.lit(0), last_start))
    )
    cut = placed.select(
        "item_id",
        "item_start",
        F.slice("words", F.col("item_start") + 1, width).alias("terms"),
    )
    key = F.substr(
        F.unhex(F.sha2(F.array_join("terms", " "), 256)), F.lit(1), F.lit(16)
    )
    windows = materialize(cut.distinct().withColumn("phrase", key))
    return windows, materialize(
        index.find(windows.select("phrase", "terms").distinct(), slop)
    )
