"""Quality rules as a cascade that stops at the first rule that rejects a text. Built-in functions only.

Each rule is timed and tried on a sample, and the rules are ordered by rejections per unit of time. The order changes
what a run costs and which rule gets the blame, but never which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.llm.expressions import (
    WORD_PATTERN,
    is_sampled,
    let,
    match_count,
    text_or_empty,
    with_struct_fields,
)

# A rule says whether a text is rejected. It gets a function that gives the text's measures by name.
Rule = Callable[[Callable[[str], Column]], Column]

REPEAT_WINDOW = 8


class RuleEstimate(NamedTuple):
    """The share of the sample that a rule rejects after the rules before it, and its mean time per text."""

    name: str
    rejection: float
    nanoseconds: float


def count_repeated_words(words: Column, width: int = REPEAT_WINDOW) -> Column:
    """The words in windows of ``width`` words that occur more than once. Windows are compared by a 64-bit hash."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                F.get(ordered, at - 1)["hash"], F.get(ordered, at + 1)["hash"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        fresh = F.transform(
            starts,
            lambda start, at: F.least(start - F.get(starts, at - 1), F.lit(width)),
        )
        return F.aggregate(fresh, F.lit(0), lambda total, more: total + more)

    def count(windows: Column) -> Column:
        numbered = F.transform(
            windows,
            lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats, let(let(F.sort_array(numbered), repeated_starts), covered)
        ).otherwise(0)

    firsts = F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))
    return let(
        F.transform(
            firsts,
            lambda _, start: F.xxhash64(*[words[start + at] for at in range(width)]),
        ),
        count,
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


# Each measure as a function of a text and its words. In the patterns, \s is ASCII white space.
MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, words: F.size(words),
    "word_chars": lambda _, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, _: match_count(text, "[#*$%&|<>]"),
    "n_lines": lambda text, _: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, _: let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    ),
    "n_repeat_words": lambda _, words: count_repeated_words(words),
    "n_echo_words": lambda _, words: F.size(
        F.filter(words, lambda word, at: word == F.get(words, at - 1))
    ),
    "n_letterless_words": lambda text, _: match_count(
        F.concat(F.lit(" "), text), r"\s[^\s\p{L}]++(?!\S)"
    ),
    "n_capital_runs": lambda text, _: match_count(text, r"\p{Lu}\p{Lu}++"),
}

# Most of these follow Rae et al., "Scaling Language Models" (2021). A repeated header or footer alone isn't junk.
DEFAULT_RULES: Mapping[str, Rule] = {
    "too_short": lambda of: of("n_words") < 20,
    "repeated_passages": lambda of: 100 * of("n_repeat_words") > 30 * of("n_words"),
    "repeated_lines": lambda of: (of("n_dup_lines") > 2)
    & (100 * of("n_dup_lines") > 30 * of("n_lines")),
    "stutter": lambda of: 100 * of("n_echo_words") > 30 * of("n_words"),
    "symbols": lambda of: 100 * of("n_symbols") > 10 * of("n_words"),
    "few_letters": lambda of: 100 * of("n_letterless_words") > 40 * of("n_words"),
    "shouting": lambda of: 100 * of("n_capital_runs") > 50 * of("n_words"),
    "odd_word_length": lambda of: let(
        of("word_chars"), lambda n: ~n.between(3 * of("n_words"), 12 * of("n_words"))
    ),
}


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = DEFAULT_RULES,
    reported: Sequence[str] = ("n_words",),
    sample_size: int = 2000,
) -> DataFrame:
    """Add the ``reported`` measures, ``rejected_by`` (the first rule of the cascade to reject, or null) and ``kept``.

    Reported measures are computed once and shared by the rules; any other only when a text reaches a rule that asks
    for it. A rule may also ask for the ``text`` or its ``words``, and doesn't reject if its answer is null.

    A null text counts as empty: all its measures are 0, so by default it is too short. Texts are measured whole.
    Every row, repeated or not, gives one row, and no rows give none.
    """
    order = [
        estimate.name for estimate in order_rules(docs, rules, reported, sample_size)
    ]

    def verdict(of: Callable[[str], Column]) -> Column:
        measures = [of(name).alias(name) for name in reported]
        return F.struct(
            *measures, _first_rejection(rules, order, of).alias("rejected_by")
        )

    return with_struct_fields(docs, _with_measures(reported, verdict)).withColumn(
        "kept", column("rejected_by").isNull()
    )


def filter_by_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = DEFAULT_RULES, sample_size: int = 2000
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, unchanged."""
    order = [
        estimate.name for estimate in order_rules(docs, rules, sample_size=sample_size)
    ]
    return docs.where(
        _with_measures((), lambda of: _first_rejection(rules, order, of).isNull())
    )


def order_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule],
    shared: Sequence[str] = (),
    sample_size: int = 2000,
) -> list[RuleEstimate]:
    """Try every rule on about ``sample_size`` documents, and order the rules by rejection per cost.

    A rule is credited only with the texts that no earlier rule rejects. Ties go to the cheaper rule, and with an empty
    sample the given order stays. One row is collected for each combination of verdicts that occurs in the sample.
    """
    clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")

    def trials(of: Callable[[str], Column]) -> Column:
        def trial(rule: Rule) -> Column:
            return F.struct(
                clock.alias("began"), rule(of).alias("rejects"), clock.alias("ended")
            )

        return F.array(*map(trial, rules.values()))

    names = list(rules)
    if not names:
        return []
    sample = docs.where(is_sampled(sample_size / max(docs.count(), 1)))
    tried = sample.select(_with_measures(shared, trials).alias("trials"))
    times = [
        F.sum(F.col("trials")[at]["ended"] - F.col("trials")[at]["began"])
        for at in range(len(names))
    ]
    outcomes = (
        tried.groupBy(F.col("trials.rejects"))
        .agg(F.count("*"), F.array(*times))
        .collect()
    )
    n_tried = max(sum(n for _, n, _ in outcomes), 1)
    costs = {
        at: max(sum(spent[at] for _, _, spent in outcomes) / n_tried, 1)
        for at in range(len(names))
    }
    estimates = []
    while costs:
        shares = {
            at: sum(n for rejects, n, _ in outcomes if rejects[at]) / n_tried
            for at in costs
        }
        best = max(costs, key=lambda at: (shares[at] / costs[at], -costs[at]))
        estimates.append(RuleEstimate(names[best], shares[best], costs.pop(best)))
        outcomes = [
            (rejects, n, spent) for rejects, n, spent in outcomes if not rejects[best]
        ]
    return estimates


def _first_rejection(
    rules: Mapping[str, Rule], order: Sequence[str], of: Callable[[str], Column]
) -> Column:
    """``coalesce`` evaluates nothing after its first value that isn't null."""
    return F.coalesce(
        *[F.when(rules[name](of), name) for name in order], F.lit(None).cast("string")
    )


def _with_measures(
    shared: Sequence[str], body: Callable[[Callable[[str], Column]], Column]
) -> Column:
    """An expression on a text's measures, of which the ``shared`` ones are computed beforehand."""

    def measure(name: str, known: Column) -> Column:
        return MEASURES[name](known["text"], known["words"]).cast("bigint").alias(name)

    def with_shared(split: Column) -> Column:
        return F.struct(
            *[split[name].alias(name) for name in given],
            *[measure(name, split) for name in shared],
        )

    given = {
        "text": text_or_empty(),
        "words": F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0),
    }
    measured = let(
        F.struct(*[value.alias(name) for name, value in given.items()]), with_shared
    )
    ready = {*given, *shared}
    return let(
        measured,
        lambda known: body(
            lambda name: known[name] if name in ready else measure(name, known)
        ),
    )
