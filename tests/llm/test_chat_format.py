"""Chat formatting: exact round trips, and trees that hold every shared turn once."""

import random
from collections import defaultdict

import pytest

from pricewise.llm import chat_format

TURNS = "conv_id bigint, turn bigint, role string, text string, row int"
#: Made-up texts that look like marks of the template, or nearly so.
TRICKY = ["<|end|>", "<\\|end|>", "\\", "<", "|text|>", "\\<|role|>user<|text|>", "<<|", "a\\|b", "", None, "é🙂\n"]


def turns(draw):
    """Made-up conversations that share initial turns in many ways; one first turn opens a third of them."""
    rows = []
    for conv in range(120):
        shared = "hot" if conv % 3 == 0 else f"first {draw.randrange(6)}"
        for turn in range(draw.randint(1, 7)):
            text = shared if turn == 0 else draw.choice(TRICKY) if turn < 3 else f"turn {draw.randrange(2)}"
            rows.append((conv, turn, ["user", "assistant"][turn % 2], text, 1))
    long = [(500 + copy, turn, "assistant", f"{turn}", 1) for copy in range(3) for turn in range(150)]
    return rows + long + [(None, 0, None, None, 1), (600, None, "user", "no number", 1), (600, 1, "user", "b", 1), (600, 1, "user", "a", 1), (600, 1, "user", "a", 1)]


@pytest.fixture(params=["one part", "many parts"])
def parts(spark, request):
    if request.param == "many parts":
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield request.param
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_round_trip_and_shared_turns_once(spark, parts):
    rows = turns(random.Random(5))
    expected = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        expected[conv].append((turn is not None, turn or 0, role or "", text or ""))
    expected = {conv: [(role, text) for *_, role, text in sorted(said)] for conv, said in expected.items()}
    forest = chat_format.format_conversations(spark.createDataFrame(rows, TURNS)).persist()

    back = {r.conv_id: r for r in chat_format.read_back(forest).collect()}
    assert {conv: [tuple(t) for t in r.turns] for conv, r in back.items()} == expected
    assert {conv: r.learned for conv, r in back.items()} == {c: "".join(t for role, t in said if role == "assistant") for c, said in expected.items()}

    streams, found = defaultdict(str), sorted(forest.collect(), key=lambda r: r.row)
    for r in found:  # depth-first: each new part stands where the stream ended
        if r.start is not None:
            assert r.start == len(streams[r.tree])
            streams[r.tree] += r.text
    for r in found:
        earlier = "".join(streams[r.tree][s.start:s.end] for s in r.attends)
        assert earlier + r.text == back[r.conv_id].text and r.position == len(earlier)
        assert (r.start is None) == (r.text == "")
    once = {tuple(said[:i]) for said in expected.values() for i in range(1, len(said) + 1)}
    length = lambda role, text: len("<|role|><|text|><|end|>") + sum(len(x.replace("\\", "\\\\").replace("<|", "<\\|")) for x in (role, text))
    assert sum(map(len, streams.values())) == sum(length(*path[-1]) for path in once)


def test_empty_table(spark):
    forest = chat_format.format_conversations(spark.createDataFrame([], TURNS))
    assert forest.count() == 0 and chat_format.read_back(forest).count() == 0
