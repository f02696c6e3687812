"""The conversation trie against a plain one, over turns made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidewake.llm.prefix_trie import Inbox, prefix_trie


def plain(conversations):
    """Nodes of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall("[^\x20\x09-\x0d]+", path[-1][1])) if path else 0
        below = [totals[c] for c in children[path]]
        totals[path] = (sum(n for n, _ in below) or 1, sum(s for _, s in below) + (len(members[path]) - 1) * words)
    out = []
    for path, ids in members.items():
        ends = sorted(i for i in ids if len(conversations[i]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        out.append((min(ids), len(path), parent, len(ids), len(children[path]), *totals[path], digest))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    texts = ["", "hello there", "a  b\tc\n", "x", "été à"]
    made = {i: [(rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.randrange(6))] for i in range(0, 900, 3)}
    made |= {i: [("system", "be kind"), ("user", "same question"), ("bot", "same answer")] for i in range(1, 400, 3)}
    made |= {i: [("system", "be kind"), ("user", f"question {i}")] for i in range(2, 300, 3)}
    made[5_000_000_000] = [("user", str(i % 7)) for i in range(300)]
    made[5_000_000_001] = made[5_000_000_000][:250] + [("user", "end")]
    return made


@pytest.mark.parametrize("top", [1 << 16, 20, 1])
def test_equals_a_plain_trie(spark, conversations, top):
    rows = [(c, None if i == 0 else i, r, t or None, 1, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int, key string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(turns, ids, top).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain(conversations)


def test_repeated_turns_and_missing_ids(spark):
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi"), (None, 0, "user", "hi")]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert sorted((r["depth"], r["n_convs"], r["n_leaves"]) for r in got) == [(0, 2, 1), (1, 2, 1), (2, 1, 1)]


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_queue_spills_and_keeps_every_message():
    rng = random.Random(2)
    sent = [((rng.randrange(50), b"k"), rng.randrange(9)) for _ in range(5000)]
    inbox = Inbox(held=300)
    for message in sent:
        inbox.push(message)
    assert inbox.spilled > 10
    assert [m for at in range(50) for m in sorted(inbox.take((at, b"k")))] == sorted(sent)
