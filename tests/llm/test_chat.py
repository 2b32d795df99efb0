"""Test chat template formatting and parsing. All conversations are synthetic."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import pytest

from tallyhouse.llm.chat import (
    CHATML,
    START_STATE,
    ChatTemplate,
    format_turns,
    extract_loss_text,
    parse_turns,
    render_conversations,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
BRACKET_TEMPLATE = ChatTemplate(
    "[[",
    "]] ",
    "</s>",
    "",
    {START_STATE: ["user"], "user": ["assistant"]},
    ["assistant"],
    ["assistant"],
)


def test_renders_template_with_loss_on_assistant_response():
    turns = make_df(TURN_SCHEMA, [(1, 1, "assistant", "4"), (1, 0, "user", "2 + 2?")])
    (row,) = (
        render_conversations(format_turns(turns))
        .withColumn("loss", extract_loss_text())
        .collect()
    )
    assert (
        row.text
        == "<|im_start|>user\n2 + 2?<|im_end|>\n<|im_start|>assistant\n4<|im_end|>\n"
    )
    assert (row.loss, row.n_faults) == ("4<|im_end|>", 0)


@pytest.mark.parametrize("block_turns", [1, 2, 1000])
def test_role_order_validation_is_independent_of_block_size(block_turns):
    faults = {
        "suaua": ".....",
        "uatta": ".....",
        "uau": "..u",
        "aua": "o..",
        "uuasa": ".o.oo",
        "u?a": ".oo",
        "s": "u",
    }
    turns = [
        (n, turn - 3, ROLES[role], "")
        for n, roles in enumerate(faults)
        for turn, role in enumerate(roles)
    ]
    formatted = format_turns(make_df(TURN_SCHEMA, turns), block_turns=block_turns)
    actual = sorted(rows(formatted.select("conv_id", "position", "fault")))
    fault_names = {".": None, "o": "out_of_order", "u": "unfinished"}
    assert actual == [
        (n, pos, fault_names[code])
        for n, codes in enumerate(faults.values())
        for pos, code in enumerate(codes)
    ]


@pytest.mark.parametrize("template", [CHATML, BRACKET_TEMPLATE])
def test_arbitrary_roles_and_texts_round_trip(template):
    rng = Random(0)
    template = replace(template, train_on_end=False)
    fragments = [
        template.turn_start,
        template.turn_end,
        template.role_end,
        template.escape,
        *"0123<|[]\\$",
        "im_end|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 2_000_000,
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    turns = [
        (7, n, "assistant" if n % 2 else rng.choice(texts[10:]), text)
        for n, text in enumerate(texts)
    ]
    rendered = render_conversations(
        format_turns(
            with_conflicting_columns(make_df(TURN_SCHEMA, turns)),
            template,
            block_turns=16,
        )
    )
    (row,) = rendered.select(
        parse_turns(template=template), extract_loss_text(template=template)
    ).collect()
    assert list(map(tuple, row[0])) == [
        (role, text or "") for _, _, role, text in turns
    ]
    assert row[1] == "".join(
        text or "" for _, _, role, text in turns if role == "assistant"
    )


def test_orders_nulls_ties_and_duplicates_deterministically():
    ordered = [
        (0, "assistant", "a"),
        (0, "user", None),
        (0, "user", "b"),
        (0, "user", "b"),
        (0, None, "c"),
    ]
    ordered += [(5000, "user", "d"), (None, "assistant", "e")]
    turns = make_df(TURN_SCHEMA, [(None, *turn) for turn in reversed(ordered)])
    (row,) = (
        render_conversations(format_turns(turns))
        .select("conv_id", parse_turns())
        .collect()
    )
    assert row[0] is None and list(map(tuple, row[1])) == [
        (role or "", text or "") for _, role, text in ordered
    ]


def test_long_conversation_spans_partitions_and_renders_in_parts(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    formatted = format_turns(
        make_df(TURN_SCHEMA, [(1, n, ROLES["ua"[n % 2]], "") for n in range(20_000)])
    )
    assert (
        formatted.selectExpr("spark_partition_id() AS task", "fault").distinct().count()
        > 2
    )
    assert sorted(rows(render_conversations(formatted).select("part", "n_faults"))) == [
        (0, 0),
        (1, 0),
    ]


def test_handles_empty_input_and_rejects_invalid_template():
    assert render_conversations(format_turns(make_df(TURN_SCHEMA))).collect() == []
    with pytest.raises(ValueError, match="escape"):
        replace(CHATML, escape="|")
