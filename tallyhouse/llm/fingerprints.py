"""SpotSigs fingerprints, after Theobald, Siddharth and Paepcke (2008). Built-in functions only.

A signature is a common word, the anchor, with the chain of content words that follows it. Anchors are frequent in prose
and rare in menus and lists, so the signatures describe a page's body. A fingerprint is a text's set of signatures.
"""

from __future__ import annotations

from collections.abc import Collection
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.llm.expressions import let, text_or_empty
from tallyhouse.operators.bloom import apply_bloom_filter
from tallyhouse.operators.joins import self_join_within_group
from tallyhouse.operators.skew import join_skewed
from tallyhouse.sources.scratch import materialize

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = frozenset("""a an the is are was were be has have had
    der die das dem den des ein eine ist sind war hat
    le la les un une est sont
    el los las una es son""".split())

# Other function words of those languages, which chains skip as they skip anchors.
STOP_WORDS = frozenset("""and or but not of to in on at by for from with as it this that
    und oder nicht von zu im auf mit für als sich
    et ou pas de du à au en dans sur par pour qui que
    y o no del al con por para se lo su""".split())

# Where no common word is within this reach, one word in so many is an anchor by its hash. That is as dense as prose.
# Its chain is the run of words up to the next such word.
MAX_ANCHOR_DISTANCE = 5
WORDS_PER_ANCHOR = 8
MAX_RUN_LENGTH = 32

# Rounding must not prune a pair that is exactly at a threshold.
_EPSILON = 1e-9

_POSTING_LIST_KEYS = ["partition", "signature"]


def fingerprint(
    text: Column | str = "text",
    chain_length: int = 2,
    distance: int = 1,
    anchors: Collection[str] = ANCHORS,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """A whole text's distinct signatures, as sorted 48-bit hexadecimal hashes with a space between them.

    Words are lower-cased runs of letters and digits. A chain takes every ``distance``-th content word, and is shorter
    at the end of the text. Stretches without common words, such as lists or another language, have anchors by hash,
    so that one line of prose can't stand for a whole body. Whether a word is an anchor depends on the few words around
    it alone. A text without any is its own one signature, and a null or empty text has the empty fingerprint. Equal
    texts have equal fingerprints, in any corpus.
    """

    def signatures(words: Column) -> Column:
        def is_common(word: Column) -> Column:
            return word.isin(*sorted({*anchors, *stop_words}))

        def chain(anchor: Column, content: Column, first: Column) -> Column:
            links = [
                F.get(content, first + distance * (step + 1) - 1)
                for step in range(chain_length)
            ]
            return F.xxhash64(anchor, *links)

        def spots(content: Column) -> Column:
            # The n-th common word, at some place, has place - n content words before it.
            def spot(place: Column, n: Column) -> Column:
                return F.when(
                    words[place].isin(*sorted(anchors)),
                    chain(words[place], content, place - n),
                )

            places = F.array_compact(
                F.transform(words, lambda word, place: F.when(is_common(word), place))
            )
            return F.array_compact(F.transform(places, spot))

        def is_drawn(word: Column) -> Column:
            return F.crc32(word) % WORDS_PER_ANCHOR == 0

        def by_hash(word: Column, place: Column) -> Column:
            first = F.greatest(place - MAX_ANCHOR_DISTANCE, F.lit(0))
            following = F.slice(words, place + 2, MAX_RUN_LENGTH)
            is_bare = ~F.exists(
                F.slice(words, first + 1, place + MAX_ANCHOR_DISTANCE + 1 - first),
                is_common,
            )
            length = F.array_position(
                F.array_append(F.transform(following, is_drawn), True), True
            ).cast("int")
            return F.when(
                is_drawn(word) & is_bare, F.xxhash64(F.slice(words, place + 1, length))
            )

        anchored = let(F.filter(words, lambda word: ~is_common(word)), spots)
        itself = F.array_compact(F.array(F.when(whole != "", F.xxhash64(whole))))
        return _default_if_empty(
            F.concat(anchored, F.array_compact(F.transform(words, by_hash))), itself
        )

    whole = text_or_empty(text)
    hashes = let(
        F.regexp_extract_all(F.lower(whole), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0),
        signatures,
    )
    shortened = F.sort_array(
        F.array_distinct(
            F.transform(hashes, lambda value: F.shiftrightunsigned(value, 16))
        )
    )
    return F.array_join(F.transform(shortened, lambda value: F.hex(value)), " ")


def likeness(left: Column | str, right: Column | str, threshold: float = 0.0) -> Column:
    """The Jaccard similarity of two fingerprints, or 0 if their lengths alone put it below ``threshold``.

    Equal fingerprints have 1, empty ones too. Null counts as empty.
    """

    def pruned(sets: Column) -> Column:
        sizes = F.size(sets[0]), F.size(sets[1])
        jaccard = let(
            F.size(F.array_intersect(sets[0], sets[1])),
            lambda n: n / (sizes[0] + sizes[1] - n),
        )
        return F.when(
            F.least(*sizes) + _EPSILON >= threshold * F.greatest(*sizes), jaccard
        ).otherwise(0.0)

    left = text_or_empty(left)
    right = text_or_empty(right)
    return F.when(left == right, 1.0).otherwise(
        let(F.array(_split_signatures(left), _split_signatures(right)), pruned)
    )


def find_matching_pairs(
    prints: DataFrame, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """All matches among rows with a ``doc_id`` and a ``fingerprint``, and who has which fingerprint.

    The first frame has a lower ``source`` and a higher ``target`` representative and their ``likeness``, which is at
    least ``threshold``. The second has each ``doc_id`` and its ``representative``, the lowest id with its fingerprint.

    Fingerprints are partitioned by length so that a match lies in the same partition or the next. Only as many of the
    rarest signatures are indexed as a match can't all miss, and long index lists are cut into tiles. Empty and null
    fingerprints and rows without an id are left out, repeated rows count once, and other columns are ignored.
    """
    distinct, members = _deduplicate_fingerprints(prints)
    met = self_join_within_group(
        _build_prefix_index(distinct, threshold), _POSTING_LIST_KEYS, "row"
    ).where(_passes_positional_filter(threshold))
    owners = join_skewed(
        members, distinct.select("key", "representative"), ["key"], "doc_id"
    )
    return (
        _verify_candidates(met, distinct, threshold).drop("pair"),
        owners.drop("key").distinct(),
    )


def find_matched_documents(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Each ``doc_id`` whose fingerprint another id shares, or which has a match in the sense of ``matching_pairs``.

    The result is exact, but pairs aren't listed. A fingerprint is first compared with one member of each of its
    index lists, which settles a mass of near copies in linear time. Only those that are left meet all the members of
    their lists. Inputs are treated as in ``matching_pairs``.
    """
    distinct, members = _deduplicate_fingerprints(prints)
    index = _build_prefix_index(distinct, threshold)
    a, b = (
        index.select(
            *_POSTING_LIST_KEYS, F.struct("left", "size", "step", "row").alias(side)
        )
        for side in "ab"
    )

    def matched(askers: DataFrame, others: DataFrame) -> DataFrame:
        met = join_skewed(askers, others, _POSTING_LIST_KEYS, "a", size=F.lit(1)).where(
            "a.row <> b.row"
        )
        pairs = _verify_candidates(
            met.where(_passes_positional_filter(threshold)), distinct, threshold
        )
        return pairs.select(F.explode("pair").alias("row"))

    shared = distinct.join(
        members.groupBy("key").count().where("count > 1"), "key", "left_semi"
    ).select("row")
    settled = materialize(
        matched(a, b.groupBy(_POSTING_LIST_KEYS).agg(F.max("b").alias("b")))
        .union(shared)
        .distinct()
    )
    unsettled = materialize(
        a.join(settled, F.col("a.row") == F.col("row"), "left_anti")
    )
    keys = distinct.join(
        matched(unsettled, b).union(settled), "row", "left_semi"
    ).select("key")
    return (
        join_skewed(members, keys, ["key"], "doc_id", "left_semi")
        .select("doc_id")
        .distinct()
    )


def _deduplicate_fingerprints(prints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each fingerprint once, with its ``key``, a ``row`` number and its ``representative``, and each id's ``key``."""
    filled = prints.where((F.col("fingerprint") != "") & F.col("doc_id").isNotNull())
    keyed = filled.select(
        "doc_id", "fingerprint", F.unhex(F.md5("fingerprint")).alias("key")
    )
    distinct = keyed.groupBy("key", "fingerprint").agg(
        F.min("doc_id").alias("representative")
    )
    numbered = distinct.withColumn("row", F.monotonically_increasing_id())
    return materialize(numbered), materialize(keyed.drop("fingerprint").distinct())


def _build_prefix_index(distinct: DataFrame, threshold: float) -> DataFrame:
    """The rarest signatures of each ``row``, in its own length ``partition`` and, one ``step`` on, in the next.

    ``left`` counts the signature and those that are commoner. One that no other fingerprint has is rarer than all, and
    needs no entry.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    sets = distinct.select("row", _split_signatures("fingerprint").alias("signatures"))
    entries = sets.select(
        "row",
        F.size("signatures").alias("size"),
        F.explode("signatures").alias("signature"),
    )
    entries = entries.withColumn("signature", F.xxhash64("signature"))
    counts = materialize(entries.groupBy("signature").count().where("count > 1"))
    counted = join_skewed(
        apply_bloom_filter(entries, counts, ["signature"]), counts, ["signature"], "row"
    )
    left = (
        F.row_number().over(
            Window.partitionBy("row").orderBy(F.desc("count"), "signature")
        )
        + _EPSILON
    )
    own = F.floor(F.log("size") / (_EPSILON - log(threshold)))
    partitions = F.posexplode(F.array(own, own + 1)).alias("step", "partition")
    index = counted.withColumn("left", left).where(
        F.col("left") >= threshold * F.col("size")
    )
    return materialize(index.select("signature", partitions, "row", "size", "left"))


def _passes_positional_filter(threshold: float) -> Column:
    """From their first shared signature on, both sides of a match have enough left for the overlap that it takes."""
    overlap = threshold / (1 + threshold) * (F.col("a.size") + F.col("b.size"))
    return (F.least("a.left", "b.left") >= overlap) & (F.least("a.step", "b.step") == 0)


def _verify_candidates(
    met: DataFrame, distinct: DataFrame, threshold: float
) -> DataFrame:
    """The ``pair`` of rows, the two representatives and the ``likeness`` of those that met in the index and match."""
    candidates = met.select(
        F.sort_array(F.array("a.row", "b.row")).alias("pair")
    ).distinct()
    ends = materialize(candidates.withColumn("row", F.explode("pair")))
    printed = join_skewed(
        ends, apply_bloom_filter(distinct, ends, ["row"]), ["row"], "pair"
    )
    both = printed.groupBy("pair").agg(
        F.min("representative").alias("source"),
        F.max("representative").alias("target"),
        F.collect_list("fingerprint").alias("prints"),
    )
    measured = F.explode(
        F.array(likeness(F.col("prints")[0], F.col("prints")[1], threshold))
    )
    return (
        both.withColumn("likeness", measured)
        .where(F.col("likeness") >= threshold)
        .drop("prints")
    )


def _split_signatures(prints: Column | str) -> Column:
    return F.array_remove(F.split(column(prints), " "), "")


def _default_if_empty(values: Column, fallback: Column) -> Column:
    return let(
        values, lambda found: F.when(F.size(found) > 0, found).otherwise(fallback)
    )
