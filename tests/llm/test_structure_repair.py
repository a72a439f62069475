"""Compare conversation repair with an exhaustive edit search. All chat turns are synthetic."""

import heapq
import itertools
import random
import re

import pytest

from crowdgauge.llm import edit_scripts
from crowdgauge.llm.edit_scripts import EditCosts, EditPlanner
from crowdgauge.llm.structure_repair import repair_conversations
from tests.llm.corpus import conversation_turns
from tests.rows import values

WHITE_SPACE = " \t\n\v\f\r"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def classify_turn_defects(turns):
    for index, (role, text) in enumerate(turns):
        if not text.strip(WHITE_SPACE):
            yield "b"
        elif (role, text) in turns[:index]:
            yield "d"
        else:
            yield "-" if text.strip(WHITE_SPACE)[-1] in ".!?" else "t"


def encode_roles(turns):
    return "".join(
        role[:1] if role[:1] in ("s", "u", "a") else "o" for role, _ in turns
    )


def search(turns, defects):
    """Return the cost, edit script and repaired turns of the cheapest valid repair.

    Uses uniform-cost search, breaking ties lexicographically by edit script.
    """
    queue, visited = [(0, "", 0, [])], set()
    while True:
        cost, script, position, result = heapq.heappop(queue)
        role_codes = encode_roles(result)
        if position == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(role_codes):
            return cost, script, result
        if (
            not VALID_ROLE_PREFIX.fullmatch(role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append((3, "D", 1, []))
        if position < len(turns) and defects[position] in "-t":
            penalty, text = int(defects[position] == "t"), turns[position][1]
            edits.append((penalty, "K", 1, [turns[position]]))
            edits += [
                (2 + penalty, "R", 1, [(role, text)]) for role in ("user", "assistant")
            ]
        for edit_cost, op_code, n_consumed, new_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    script + op_code,
                    position + n_consumed,
                    result + new_turns,
                ),
            )


def brute_force_repair(rows):
    """Return the findings and repaired turns for one conversation's `(turn, role, text)` rows."""
    normalized_rows = [
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    ]
    turns = [row[2:] for row in sorted(normalized_rows)]
    turn_numbers = {row[0] for row in rows} - {None}
    defects = "".join(classify_turn_defects(turns))
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    transitions = itertools.pairwise(encode_roles(turns))
    n_invalid_transitions = sum(
        first + second not in ("su", "ua", "au") for first, second in transitions
    )
    cost, script, result = search(turns, defects)
    return (
        n_gaps,
        *map(defects.count, "bdt"),
        n_invalid_transitions,
        cost,
        script,
    ), result


def assert_repair_matches_reference(spark, conversations, strays=()):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    repair = repair_conversations(conversation_turns(spark, [*rows[::-1], *strays]))
    expected = {
        conv_id: brute_force_repair(turns)
        for conv_id, turns in sorted(conversations.items())
    }
    assert values(repair.findings) == [
        (conv_id, *findings) for conv_id, (findings, _) in expected.items()
    ]
    assert values(repair.turns) == [
        (conv_id, n, *turn)
        for conv_id, (_, turns) in expected.items()
        for n, turn in enumerate(turns)
    ]


def test_planner_matches_exhaustive_search_on_all_short_conversations():
    planner = EditPlanner(EditCosts())
    turn_types = [*itertools.product("suao", "-t"), ("u", "b")]
    for rows in (
        rows for n in range(5) for rows in itertools.product(turn_types, repeat=n)
    ):
        role_codes, defects = ("".join(row[field] for row in rows) for field in (0, 1))
        assert planner.cheapest(role_codes, defects) == search(rows, defects)[:2]


def test_planning_long_conversation_in_spans_matches_exhaustive_search(monkeypatch):
    rng = random.Random(0)
    role_codes, defects = (
        "".join(rng.choices(codes, k=200)) for codes in ("suuaao", "----tbd")
    )
    monkeypatch.setattr(edit_scripts, "SPANS_AT_ONCE", 3)
    expected = search(list(zip(role_codes, defects)), defects)[:2]
    assert EditPlanner(EditCosts()).cheapest(role_codes, defects) == expected


def test_planner_applies_and_validates_edit_costs():
    assert EditPlanner(EditCosts()).cheapest("u", "-") == (2, "KI")
    assert EditPlanner(EditCosts(insert=9)).cheapest("u", "-") == (3, "D")
    with pytest.raises(ValueError, match="two insertions"):
        EditPlanner(EditCosts(insert=1))


def test_random_conversations_match_reference_across_section_boundaries(spark):
    rng = random.Random(1)
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "admin",
        "User",
        None,
    ]
    texts = [
        "Yes.",
        "No! \n",
        "Well",
        "Why?",
        "a. ",
        " \t\v",
        "",
        None,
        *(f"{n}." for n in "abc"),
    ]

    def generate_row():
        turn = rng.choice([None, *range(-2, 4), 1023, 1024, 90_000])
        return turn, rng.choice(roles), rng.choice(texts)

    conversations = {
        conv_id: [generate_row() for _ in range(rng.randint(1, 12))]
        for conv_id in range(300)
    }
    assert_repair_matches_reference(spark, conversations)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    conversations = {
        1: [(None, None, None)],
        2: [
            (0, "user", long_text),
            (0, "user", long_text),
            (7, "assistant", f"{long_text}."),
        ],
        3: [(0, "system", "Be brief.")],
    }
    assert_repair_matches_reference(
        spark, conversations, strays=[(None, 0, "user", "Lost.")]
    )


def test_edits_record_operation_applied_to_each_row(spark):
    rows = [(1, 3, "assistant", "Hello."), (1, 4, "user", ""), (1, 5, "tool", "42.")]
    edits = repair_conversations(
        conversation_turns(spark, [*rows, (1, 6, "agent", "Bye.")])
    ).edits
    assert values(edits.drop("conv_id")) == [
        (0, "I", None, 0, "user", ""),
        (1, "K", 3, 1, "assistant", "Hello."),
        (2, "D", 4, None, "user", ""),
        (3, "R", 5, 2, "user", "42."),
        (4, "K", 6, 3, "agent", "Bye."),
    ]


def test_empty_table_returns_no_rows(spark):
    repair = repair_conversations(conversation_turns(spark, []))
    assert repair.findings.isEmpty() and repair.turns.isEmpty()
