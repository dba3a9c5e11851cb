"""The conversation trie against prefixes kept in Python dictionaries, on invented turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from tillstar.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, below = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                below[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[b] for b in below[p]) or 1
        saved[p] = sum(saved[b] for b in below[p]) + (len(members[p]) - 1) * (len(p[-1][1].split()) if p else 0)
    rows = []
    for p, m in members.items():
        ends = ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p))
        rows.append((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(below[p]), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def found(spark, conversations, **options):
    rows = [(c, i, r, t, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    tree = prefix_trie.with_end_checksums(prefix_trie.prefix_tree(turns, ids, **options), ids=7)
    return sorted((tuple(r) for r in tree.select(*COLUMNS).collect()), key=lambda r: r[:2])


def test_matches_dictionaries(spark):
    rng = random.Random(3)
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "yes", "no no", "a b c"])) for _ in range(rng.randint(0, 6))] for c in range(400)}
    # A third of all conversations are copies, and one is long.
    conversations |= {c: [("u", "hi there"), ("a", "hello")] for c in range(500, 700)}
    conversations[900] = [("u", f"turn {i % 3}") for i in range(300)]
    conversations[901] = conversations[900][:299]
    want = expected(conversations)
    assert found(spark, conversations) == want
    assert found(spark, conversations, stretch=2) == want


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 2, "u", "b"), (1, 2, "u", "b"), (2, 0, "", ""), (2, 5, "u", "b"), (None, 1, "u", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tree = prefix_trie.with_end_checksums(prefix_trie.prefix_tree(turns))
    got = sorted((tuple(r) for r in tree.select(*COLUMNS).collect()), key=lambda r: r[:2])
    assert got == expected({1: [("", ""), ("u", "b"), ("u", "b")], 2: [("", ""), ("u", "b")]})
    assert prefix_trie.prefix_tree(turns.limit(0)).nodes.count() == 0


def test_packed_arrays_lead_to_every_child():
    rng = np.random.default_rng(2)
    parents, codes, known = [], [], set()
    for node in range(1, 3000):
        while True:
            edge = (int(rng.integers(0, node) ** 2 // max(node, 1)), int(rng.integers(0, 500)))
            if edge not in known:
                break
        known.add(edge)
        parents.append(edge[0])
        codes.append(edge[1])
    trie = prefix_trie.pack(np.array(parents), np.array(codes))
    slots = [0]
    for parent, code in zip(parents, codes):
        slots.append(int(trie.step(np.array([slots[parent]]), np.array([code]))[0]))
    assert min(slots) == 0 and len(set(slots)) == len(slots)
    missing = [(p, c) for p in range(0, 3000, 37) for c in range(0, 500, 13) if (p, c) not in known]
    assert all(trie.step(np.array([slots[p]]), np.array([c]))[0] == -1 for p, c in missing)
    assert len(trie.check) < 3 * len(slots)
