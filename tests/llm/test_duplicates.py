"""Duplicate operators against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import xxhash

from starforge.llm import exact_dedup, line_chunks, simhash, sketches
from starforge.llm.neighbours import with_next_text

A_TO_Z = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def test_golomb_code_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 500):
        for rest_bits in (0, 3, 50):
            values = np.sort(rng.integers(0, 1 << (rest_bits + 6), n, dtype=np.uint64))
            assert exact_dedup.golomb_decode(exact_dedup.golomb_encode(values, rest_bits), n, rest_bits).tolist() == values.tolist()


def test_exact_duplicates_equal_sql(docs, none, rows):
    sql = Path(exact_dedup.__file__).with_name("exact_duplicates.sql").read_text()
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [(i, t) for i, t, _, _ in rows])
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == Counter(con.execute(sql).fetchall())
    assert exact_dedup.exact_duplicates(none).count() == 0


def brute_fingerprint(text):
    words = (text or "").encode().translate(A_TO_Z).split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, none, rows):
    prints = [brute_fingerprint(t) for _, t, _, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == Counter((r[0], p, first[g]) for r, p, g in zip(rows, prints, group))
    assert simhash.near_duplicates(none).count() == 0


def test_vantage_tree_finds_all_links_in_a_dense_shard():
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    points = np.array(sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(60)}), np.uint64)
    links = simhash.Links(len(points))
    i, j = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4)
    links.join(i, j)
    assert simhash.search_tree(points, 4).tolist() == links.group.tolist()


def test_repeated_passages_go_and_the_first_stays(spark, docs, none):
    passage = "\n".join(f"made up passage line {i} " + " ".join(f"word{i}{k}" for k in range(24)) for i in range(4))
    other = [" ".join(f"{name}{k}" for k in range(30)) for name in "abcdef"]
    texts = [f"{other[0]}\n{passage}\n{other[1]}", f"{other[2]}\n{other[3]}\n{passage}", other[4], None, f"{passage}\n{other[5]}"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(frame).collect()}
    assert found == {0: texts[0], 1: f"{other[2]}\n{other[3]}", 2: texts[2], 3: None, 4: other[5]}
    assert line_chunks.remove_repeated_chunks(docs).count() == docs.count()
    assert line_chunks.remove_repeated_chunks(none).columns == [*none.columns, "removed_chunks"]


def test_passages_go_whole_after_different_short_lines(spark):
    rng = random.Random(8)
    line = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))  # made-up words, none of them twice
    texts, expected = [], []
    for lengths in [[60], [12, 60], [5] * 12, [7, 12, 5, 9, 8], [5, 4, 5], [9, 1, 5], *[[rng.randint(1, 12) for _ in range(9)] + [9] for _ in range(30)]]:
        passage = "\n".join(line(n) for n in lengths)
        for copy in range(2):
            before, after = ("\n".join(line(rng.randint(1, 12)) for _ in range(rng.randint(1, 6))) for _ in range(2))
            texts.append(f"{before}\n{passage}\n{after}")
            expected.append(f"{before}\n{after}" if copy else texts[-1])
    again = line(5)
    texts += ["\n".join([again] * 9), f"\n{texts[0]}\n\n"]
    expected += [f"{again}\n{again}", ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(frame).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_chunks_join_to_the_text(rows):
    for _, text, _, _ in rows:
        if text is not None:
            assert "\n".join(c for c, _, _ in line_chunks.chunks(text)) == text


def test_sketches_estimate_and_merge():
    words = [f"w{i}" for i in range(4000)]
    a, b = " ".join(words[:3000]), " ".join(words[1000:])
    one, two = sketches.sketch_of(a), sketches.sketch_of(b)
    assert abs(sketches.resemblance(one, two) - 0.5) < 0.12
    assert abs(sketches.containment(one, two) - 2 / 3) < 0.15
    assert abs(sketches.distinct_shingles(one) / 2996 - 1) < 0.2
    assert sketches.merge(one, two).tolist() == sketches.merge(two, one).tolist()
    assert sketches.read(sketches.written(one)).tolist() == one.tolist()
    assert sketches.resemblance(sketches.sketch_of(None), sketches.sketch_of("")) == 1.0
    assert len(sketches.sketch_of("few words")) == 1


def test_next_text_follows_descending_ids(spark, docs, none, rows):
    order = sorted(((i, t or "") for i, t, _, _ in rows), key=lambda r: (-r[0], r[1]))
    expected = Counter((i, t, order[(k + 1) % len(order)][1]) for k, (i, t) in enumerate(order))
    assert Counter(map(tuple, with_next_text(docs).collect())) == expected
    assert with_next_text(none).count() == 0
    assert hashlib.sha256(with_next_text(docs.where("doc_id = 300")).first().next_text.encode()).hexdigest() == hashlib.sha256(b"a").hexdigest()
