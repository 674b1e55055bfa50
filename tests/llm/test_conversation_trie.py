"""The conversation trie against one built turn by turn in plain Python.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from galeforce.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, place string"


def built_by_hand(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        children = sum(1 for m in members if m and m[:-1] == node)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children, len(childless), saved, digest))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_are_those_of_a_trie_built_by_hand(spark, seed):
    draw = random.Random(seed)
    conversations = {c: [] for c in range(-3, 60)}
    for conv in conversations:
        if conv % 7:
            source = conversations[draw.choice([-3, conv // 2, conv - 1])] if conv > 0 else []
            conversations[conv] = source[: draw.randrange(12)] + [(draw.choice(["user", "tool"]), "é𝛼x"[: draw.randrange(4)]) for _ in range(draw.randrange(6))]
    conversations[100] = conversations[101] = [("user", str(i)) for i in range(37)]
    rows = [(c, 10 * i if i else None, role or None, text or None, "n", "p") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    found = conversation_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "", "")], SCHEMA).repartition(5), ids).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == built_by_hand(conversations)


def test_repeated_turns_and_one_conversation(spark):
    rows = spark.createDataFrame([(5, 1, "user", "b", "", ""), (5, 0, "user", "a", "", ""), (5, 1, "user", "b", "", "")], SCHEMA)
    assert {tuple(r) for r in conversation_trie(rows).collect()} == built_by_hand({5: [("user", "a"), ("user", "b"), ("user", "b")]})


def test_many_conversations_end_at_one_node(spark):
    same = spark.range(9000).selectExpr("id as conv_id", "0L as turn", "'user' as role", "'hi' as text")
    last = [r for r in conversation_trie(same).collect() if r.depth == 1]
    assert [r.n_convs for r in last] == [9000]
    assert last[0].ends_sha256 == hashlib.sha256(",".join(map(str, range(9000))).encode()).hexdigest()


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
