"""A positional inverted index with phrase and proximity search, using only built-in Spark functions.

As in a search engine, the index is partitioned by document: each task sorts its own postings by term and writes one
segment. Building it requires no shuffle, and the posting list of a very common term is spread across all segments.

Searches never read the source texts. They take the posting list of a phrase's rarest term, subtract that term's offset
in the phrase from each position, and intersect the result with the posting list of the second rarest. Postings for the
other terms are then read only for the few candidate documents. Bloom filters select postings during the segment scan,
so the full index is never shuffled, regardless of the number of phrases.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.operators.bloom import apply_bloom_filter
from tallyhouse.operators.skew import join_skewed
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore

# A term is a run of ASCII letters, digits and non-ASCII characters.
_TERM_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Sentinel term appended after each document's last word. Its posting stores the document id.
_END_MARKER = ""

_MATCH_START_KEYS = ("phrase", "row", "start")


@dataclass(frozen=True)
class PostingIndex:
    """An index of the ``term``, ``row`` and ``pos`` of every word in a corpus. ``row`` is the internal document id."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PostingIndex:
        """Index the full text of every document, writing to a store at ``path`` or to scratch space by default.

        Each input row is a separate document, even if its id is null or duplicated. A null or empty text has no words,
        and other columns are ignored.
        """
        words = F.concat(extract_words("text"), F.array(F.lit(_END_MARKER))).alias(
            "words"
        )
        tokenized = docs.select(
            "doc_id", F.monotonically_increasing_id().alias("row"), words
        )
        exploded = tokenized.select(
            "doc_id", "row", F.posexplode("words").alias("pos", "word")
        )
        doc_id = F.when(F.col("word") == _END_MARKER, F.col("doc_id")).alias("doc_id")
        postings = exploded.select(
            normalize_term("word").alias("term"), "row", "pos", doc_id
        )
        # Sorting by hash clusters a term's postings as well as sorting by term does, and lets Spark use radix sort.
        segments = postings.sortWithinPartitions(F.hash("term"))
        if path is None:
            return cls(materialize(segments))
        return cls(
            TableStore(docs.sparkSession, path)
            .publish({"postings": segments})
            .read("postings")
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PostingIndex:
        """Open an existing index at ``path``."""
        return cls(TableStore(spark, path).read("postings"))

    def documents(self) -> DataFrame:
        """Return the ``row``, ``doc_id`` and ``n_words`` of each indexed document."""
        return self.postings.where(F.col("term") == _END_MARKER).selectExpr(
            "row", "doc_id", "BIGINT(pos) AS n_words"
        )

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return phrase matches as ``phrase``, ``row``, and the word positions ``start`` and ``end`` (exclusive).

        ``phrases`` has a unique key ``phrase`` and an array of ``terms``. A match contains the terms in order, with at
        most ``slop`` intervening words in total. Each matching start position produces one row with its earliest end,
        so matches may overlap. A phrase without terms matches nothing.
        """
        if slop < 0:
            raise ValueError("The slop can't be negative")
        terms = materialize(self._by_rarity(phrases))
        shift = F.explode(
            F.sequence(F.lit(0), F.when(F.col("offset") > 0, slop).otherwise(0))
        )

        def match_postings(expected_terms: DataFrame, postings: DataFrame) -> DataFrame:
            """Return the expected terms found at ``start + offset + shift``, with one row per matching ``shift``."""
            probes = expected_terms.withColumn("shift", shift).withColumn(
                "pos", F.expr("start + offset + shift")
            )
            return probes.join(postings, ["row", "pos", "term"], "left_semi")

        rare_postings = materialize(self._lists(terms.where("rarity <= 2")))
        anchors = join_skewed(
            rare_postings, terms.where("rarity = 1"), ["term"], "row", size=F.lit(1)
        )
        aligned = anchors.withColumn("shift", shift).withColumn(
            "start", F.expr("pos - offset - shift")
        )
        pair_matches = match_postings(
            aligned.where("start >= 0").select(*_MATCH_START_KEYS, "next.*"),
            rare_postings,
        )
        candidate_starts = materialize(
            pair_matches.select(*_MATCH_START_KEYS).distinct()
        )

        expected_terms = join_skewed(
            candidate_starts, terms.drop("next"), ["phrase"], "row", size=F.lit(1)
        )
        matched = match_postings(
            expected_terms,
            apply_bloom_filter(self._lists(terms), candidate_starts, ["row"]),
        )
        occurrences = F.sort_array(F.collect_list(F.struct("offset", "shift")))
        prefixes = matched.groupBy(*_MATCH_START_KEYS, "length").agg(
            _match_terms_in_order(occurrences).alias("last")
        )
        full_matches = prefixes.where("last.offset = length - 1")
        return full_matches.selectExpr(
            "phrase", "row", "start", "start + length + last.shift AS end"
        )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their ``offset`` and ``rarity`` (rank by corpus frequency, 1 is rarest).

        ``next`` is the next rarest term in the phrase, or the term itself if there is none. Phrases containing a term
        that is missing from the corpus are dropped.
        """
        terms = phrases.select(
            "phrase",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        terms = materialize(terms)
        term_counts = join_skewed(
            terms, self._lists(terms).groupBy("term").count(), ["term"], "phrase"
        )
        phrase_window = Window.partitionBy("phrase")
        current_term = F.struct("term", "offset")
        rarity_window = phrase_window.orderBy("count", "offset")
        window_columns = {
            "rarity": F.row_number().over(rarity_window),
            "next": F.coalesce(F.lead(current_term).over(rarity_window), current_term),
            "n_known": F.count("*").over(phrase_window),
        }
        return (
            term_counts.withColumns(window_columns)
            .where("n_known = length")
            .drop("count", "n_known")
        )

    def _lists(self, terms: DataFrame) -> DataFrame:
        """Return the full posting lists for ``terms``, plus any Bloom filter false positives."""
        return apply_bloom_filter(
            self.postings.drop("doc_id").where(F.col("term") != _END_MARKER),
            terms,
            ["term"],
        )


def extract_words(text: Column | str) -> Column:
    """Extract the words of a text without normalizing them. Returns an empty array for null."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(_TERM_PATTERN), 0)


def normalize_term(word: Column | str) -> Column:
    """Lowercase ASCII letters only. ``lower`` is faster than ``translate``, but would also change non-ASCII letters."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, ascii_uppercase, ascii_lowercase)
    )


def _match_terms_in_order(occurrences: Column) -> Column:
    """Greedily match each term at its earliest position after the previous one, and return the last term matched."""

    def extend_match(last: Column, term: Column) -> Column:
        return F.when(
            (term["offset"] == last["offset"] + 1) & (term["shift"] >= last["shift"]),
            term,
        ).otherwise(last)

    return F.aggregate(
        occurrences,
        F.struct(F.lit(-1), F.lit(0)).cast("struct<offset: int, shift: int>"),
        extend_match,
    )
