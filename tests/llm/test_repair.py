"""Test conversation repair against an exhaustive search of edit sequences. All turns are synthetic."""

from __future__ import annotations

from functools import cache
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.repair import FAULTS, repair_conversations
from tallyhouse.llm.role_parser import (
    ACCEPTED,
    FLAWED,
    SOUND,
    VOID,
    EditCosts,
    RoleGrammar,
    RoleParser,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_df, rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
STATUS_BY_DEFECT = {None: SOUND, "truncated": FLAWED, "blank": VOID, "duplicate": VOID}
ROLE_NAMES = {"u": "user", "a": "assistant"}


@cache
def edits_into(initials: str, marks: str, target: str) -> tuple[float, str]:
    """Return the cost and actions of the cheapest edit sequence that produces exactly the target roles."""
    candidates = [(0, "") if not initials and not target else (float("inf"), "")]

    def add_candidate(cost: int, action: str, n_read: int, n_written: int) -> None:
        suffix_result = edits_into(
            initials[n_read:], marks[n_read:], target[n_written:]
        )
        candidates.append((cost + suffix_result[0], action + suffix_result[1]))

    if initials:
        add_candidate(2, "D", 1, 0)
    if target[:1] in ROLE_NAMES:
        add_candidate(5, "I", 0, 1)
    if (
        initials
        and target
        and marks[0] != VOID
        and (initials[0] == target[0] or target[0] in ROLE_NAMES)
    ):
        role_changed = initials[0] != target[0]
        add_candidate(role_changed + 5 * (marks[0] == FLAWED), "KR"[role_changed], 1, 1)
    return min(candidates)


def find_best_repair(initials: str, marks: str) -> tuple[int, str, str]:
    targets = [
        "",
        *(
            prefix + "ua" * n
            for prefix in ("", "s")
            for n in range(1, len(initials) + 2)
        ),
    ]
    return min((*edits_into(initials, marks, target), target) for target in targets)


def run_repair(turns: list[tuple]) -> tuple[tuple, str, list[tuple]]:
    """Return the expected report, edit actions and repaired turns for (turn, role, text) rows."""
    turns = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in turns
    )
    messages = [turn[2:] for turn in turns]
    turn_numbers = {turn[1] for turn in turns} - {None}
    defects = []
    for i, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        defect_flags = (
            not last_char,
            (role, text) in messages[:i],
            last_char not in ".!?",
        )
        defects.append(
            next(
                (defect for defect, detected in zip(FAULTS, defect_flags) if detected),
                None,
            )
        )
    initials = "".join(role[:1] or " " for role, _ in messages)
    cost, actions, target = find_best_repair(
        initials, "".join(map(STATUS_BY_DEFECT.get, defects))
    )
    message_iter = iter(messages)
    role_iter = iter(target)
    repaired_turns = []
    for action in actions:
        role, text = ("", "") if action == "I" else next(message_iter)
        if action != "D":
            initial = next(role_iter)
            repaired_turns.append(
                (role if action == "K" else ROLE_NAMES[initial], text)
            )
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
    )
    return (
        (n_missing_turns, *map(defects.count, FAULTS), n_invalid_transitions, cost),
        actions,
        repaired_turns,
    )


def random_turns(rng: Random, n_rows: int) -> list[tuple]:
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "usher",
        "Expert",
        "😀",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \n",
        "Yes.",
        "Yes.",
        "No!\t",
        "\xa0",
        "so? but",
        *(f"Point {n}." for n in range(30)),
    ]
    turn_numbers = [None, *range(-1, 2 * n_rows)]
    return [
        (rng.choice(turn_numbers), rng.choice(roles), rng.choice(texts))
        for _ in range(n_rows)
    ]


def test_parser_finds_optimal_repair_for_all_short_conversations():
    parser = RoleParser()
    for n_rows in range(4):
        for conversation in product(
            product("suat", SOUND + FLAWED + VOID), repeat=n_rows
        ):
            initials, marks = ("".join(row[i] for row in conversation) for i in (0, 1))
            cost, actions, roles = parser.parse(initials, marks)[ACCEPTED]
            assert (cost, actions, roles.replace(" ", "")) == find_best_repair(
                initials, marks
            )


@pytest.mark.parametrize("part_rows", [1, 4, 2048])
def test_reports_and_repairs_are_independent_of_part_size(part_rows):
    rng = Random(part_rows)
    conversations = {
        conv_id: random_turns(rng, rng.randint(1, 9)) for conv_id in [None, *range(150)]
    }
    conversations |= {
        200: random_turns(rng, 90),
        201: [(0, "user", "long " * 100_000), (1, "assistant", "Ok.")] * 2,
    }
    turns_df = make_df(
        SCHEMA,
        [
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns
        ],
    ).repartition(3)
    repair = repair_conversations(
        with_conflicting_columns(turns_df).selectExpr("*", "0 AS part", "0 AS place"),
        part_rows=part_rows,
    )
    expected = {conv_id: run_repair(turns) for conv_id, turns in conversations.items()}
    assert to_multiset(repair.report) == to_multiset(
        (conv_id, *report) for conv_id, (report, _, _) in expected.items()
    )
    assert to_multiset(repair.turns()) == to_multiset(
        (conv_id, n, *turn)
        for conv_id, result in expected.items()
        for n, turn in enumerate(result[2])
    )
    actions_by_conv = dict.fromkeys(conversations, "")
    for conv_id, _, part_actions in rows(
        repair.parts.select("conv_id", "part", "edits.action").orderBy("part")
    ):
        assert len(part_actions) - part_actions.count("I") <= part_rows
        actions_by_conv[conv_id] += "".join(part_actions)
    assert actions_by_conv == {
        conv_id: actions for conv_id, (_, actions, _) in expected.items()
    }


def test_large_conversation_with_null_turn_numbers_is_spread_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = (
        "0L AS conv_id",
        "BIGINT(NULL) AS turn",
        "'user' AS role",
        "concat(id, '.') AS text",
    )
    repair = repair_conversations(spark.range(6000).selectExpr(*columns), part_rows=100)
    assert rows(repair.report) == [(0, 0, 0, 0, 0, 5999, 3000)]
    assert repair.parts.select(F.spark_partition_id()).distinct().count() == 4


def test_custom_grammar_and_edit_costs():
    tool_grammar = RoleGrammar(
        {"C": ("", "CuR"), "R": ("a", "Rta")}, written=("user", "assistant")
    )
    parser = RoleParser(tool_grammar, EditCosts(rerole=9, delete=9, insert=1))
    assert parser.neighbours() == ["at", "au", "ta", "ua"]
    assert parser.parse("utt", SOUND * 3)[ACCEPTED] == (3, "KIKIKI", "uatata")
    with pytest.raises(ValueError, match="left recursion"):
        RoleParser(RoleGrammar({"C": ("", "uaC")}, written=("user", "assistant")))


def test_empty_input_returns_no_rows():
    repair = repair_conversations(make_df(SCHEMA))
    assert rows(repair.report) == rows(repair.turns()) == []
