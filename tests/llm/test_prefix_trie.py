"""The prefix trie against one built from nested dictionaries of whole texts."""

import hashlib
import random
from collections import defaultdict

from thermolake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def _expected(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved, rows = {}, {}, set()
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[x] for x in children[p]) or 1
        size = len(p[-1][1].encode()) if p else 0
        saved[p] = sum(saved[x] for x in children[p]) + (len(members[p]) - 1) * size
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        parent = min(members[p[:-1]]) if p else None
        rows.add((min(members[p]), len(p), parent, len(members[p]), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _made_up(n, seed=3):
    """Made-up chats over few texts, so that many share their first turns; a third are equal."""
    draw = random.Random(seed)
    texts = [(r, t) for r in ("user", "assistant") for t in ("", "ja", "né", "a long answer " * 9)]
    made = {c: tuple(draw.choices(texts, k=draw.randint(1, 6))) for c in range(n)}
    made.update({c: (texts[1],) * 4 for c in range(0, n, 3)})
    return made


def _turns(conversations):
    return [(c, i * 10, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_trie_equals_dictionaries_whatever_the_shards(spark):
    made = _made_up(400)
    turns = spark.createDataFrame(_turns(made), SCHEMA).repartition(5)
    for shard_turns in (1, 30, 1 << 20):
        assert {tuple(r) for r in prefix_trie(turns, shard_turns=shard_turns).collect()} == _expected(made)


def test_odd_rows(spark):
    made = {7: (("user", "b"), ("", ""), ("user", "a")), 8: (("user", "a"),) * 2000, 9: ()}
    rows = [(7, 3, "user", "a", ""), (7, None, "user", "b", ""), (7, 1, None, None, ""), (None, 1, "user", "lost", "")]
    rows += [(8, 5, "user", "a", "")] * 2000
    ids = spark.createDataFrame([(7,), (8,), (9,), (9,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert {tuple(r) for r in found.collect()} == _expected(made)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
