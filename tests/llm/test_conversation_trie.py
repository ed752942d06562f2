"""The prefix trie against a version that holds every prefix in memory, on made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from paymatch.llm.conversation_trie import build_trie, end_digests, gather_turns, node_turns

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, node string, weight string"


def table(spark, rows):
    return spark.createDataFrame([(c, t, "x", None) for c, t in rows], SCHEMA)


def made_up_chats() -> list[tuple[int, list[tuple[str | None, str | None]] | None]]:
    rng = random.Random(6)
    turns = [("user", "Hi"), ("user", "Hé"), ("assistant", "Hi"), (None, "Hi"), ("user", None), ("", "userHi")]
    chats = [(c, [rng.choice(turns[: 2 + c % 5]) for _ in range(rng.randrange(6))]) for c in range(300)]
    return chats + [(-7, chats[3][1]), (1000, None), (1001, []), (1002, [("user", "long " * 9000)] * 60)]


def test_trie_equals_brute_force(spark):
    chats = made_up_chats()
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in chats:
        path = tuple((r or "", t or "") for r, t in turns or [])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    want = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        want[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in members if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
        )
    trie = build_trie(table(spark, [*chats, chats[0]]))
    rows = trie.nodes.collect()
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in rows} == want
    assert len(rows) == len(members)

    digests = dict(end_digests(trie.ends).collect())
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    assert sorted(digests.values()) == sorted(map(digest, ends.values()))
    texts = {(r.role or "", r.text or "") for r in node_turns(trie, table(spark, chats)).collect()}
    assert texts == {n[-1] for n in members if n}


def test_empty_table_has_no_nodes(spark):
    trie = build_trie(table(spark, []))
    assert trie.nodes.count() == trie.ends.count() == end_digests(trie.ends).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 0, None, None), (1, 0, None, None), (None, 0, "user", "x"), (2, 0, "b", "")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()}
    assert got == {1: [("user", "a"), ("", ""), ("", ""), ("user", "c")], 2: [("b", "")]}
