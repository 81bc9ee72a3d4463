"""Conversation tries and vector codes against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

from starforge.llm import prefix_trie, vector_codes


def brute_trie(turns):
    """Every node by listing the members of every beginning."""
    paths = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            paths[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple((r, t) for _, r, t in sorted(found)) for c, found in paths.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    ends = {n: ",".join(str(c) for c in inside if paths[c] == n) for n, inside in members.items()}
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    )


def test_trie_equals_brute_force(spark):
    rng = random.Random(5)  # made-up chat turns; a third of the conversations are the same
    turns = []
    for conv in range(300):
        for turn in range(5 if conv % 3 == 0 else rng.randint(1, 7)):
            turns.append((conv, turn, "user" if turn % 2 else "bot", "same" if conv % 3 == 0 else rng.choice(["hi", "yes", "é" * 9])))
    turns += [(1000, None, None, None), (1000, 3, "user", "x"), (1000, 3, "user", "x"), (1000, 3, "bot", "z"), (None, 1, "user", "lost"), (1001, 0, "user", "long " * 50_000)]
    made = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = prefix_trie.prefix_trie(prefix_trie.turn_steps(made)).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == brute_trie(turns)
    assert prefix_trie.prefix_trie(prefix_trie.turn_steps(made.limit(0))).count() == 0


def test_nearest_entry_equals_a_full_search():
    rng = np.random.default_rng(1)
    for spread in (2, 5000):  # small numbers give many ties
        entries, parts = rng.integers(-spread, spread, (16, 8)), rng.integers(-spread, spread, (3000, 8))
        index, distance = vector_codes.Codebook(entries).nearest(parts)
        all_distances = ((parts[:, None] - entries[None]) ** 2).sum(2)
        assert (index == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


def test_codes_of_odd_vectors(spark):
    rng = random.Random(6)
    made = [(i, [rng.uniform(-1, 1) for _ in range(16)], i % 3 if i % 5 else None) for i in range(200)]
    odd = [(200, None, 1), (201, [None] * 16, 1), (202, [float("nan")] * 16, 1), (203, [float("inf")] * 16, 1), (204, [1.0], 1), (205, [], 1)]
    schema = "vec_id long, embedding array<float>, label int"
    found = vector_codes.encode_vectors(spark.createDataFrame(made + odd + made[:1], schema)).collect()
    assert sorted(r.vec_id for r in found) == sorted([*range(200), 0])
    errors = Counter()
    for r in found:
        errors[r.label] += r.error
    assert all(r.label_error == errors[r.label] and len(r.code) == 16 for r in found) and len({r.codebooks_sha256 for r in found}) == 1
    few = vector_codes.encode_vectors(spark.createDataFrame(made[:3], schema)).collect()
    assert [r.error for r in few] == [0, 0, 0]
    assert vector_codes.encode_vectors(spark.createDataFrame([], schema)).count() == 0
