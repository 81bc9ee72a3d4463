"""Models by held-out accuracy, and the source mix by its deviation from the target."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starforge.llm import language, mixing, scoring, toxicity


def test_language_of_held_out_texts(spark, docs, none, rows):
    model = spark.sparkContext.broadcast(language.fit(docs.where("doc_id % 5 != 0")))
    found = {r.doc_id: r for r in docs.select("doc_id", language.identify(F.col("text"), model).alias("l")).select("doc_id", "l.*").collect()}
    held = [(found[i].lang, la) for i, t, la, _ in rows if i < 80 and i % 5 == 0 and len(t) > 40]
    assert sum(a == b for a, b in held) >= 0.9 * len(held)
    assert [found[i].lang for i in (200, 201, 202, 203)] == ["und"] * 4
    signs = spark.createDataFrame([("12 ½",), ("²",)], "text string")
    assert {r[0] for r in signs.select(language.identify(F.col("text"), model)["lang"]).collect()} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = spark.sparkContext.broadcast(language.fit(none))
    assert docs.select(language.identify(F.col("text"), nothing)["lang"]).distinct().first()[0] == "und"


def test_toxicity_of_held_out_texts(spark, docs):
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    made = []
    for i in range(300):  # made-up texts; "grumblefoo" and "snarkbar" stand for insults
        words = rng.choices(plain, k=60)
        if i % 5 == 0:
            words[rng.randrange(60)] = "grumblefoo"
            words[rng.randrange(60)] = "Snarkbar!"
        made.append((i, " ".join(words), int(i % 5 == 0)))
    texts = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    labels = texts.select("doc_id", "toxic").unionByName(spark.createDataFrame([(None, 1), (7, None), (9999, 1)], "doc_id long, toxic int"))
    model = spark.sparkContext.broadcast(toxicity.fit(texts.drop("toxic"), labels.where("doc_id % 3 != 0 or doc_id is null")))
    found = texts.where("doc_id % 3 = 0").select("toxic", toxicity.toxicity(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in found) >= 0.97 * len(found)
    scores = docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s < 0.3 for r in scores)
    nothing = spark.sparkContext.broadcast(toxicity.fit(docs, labels.limit(0)))
    assert docs.where(toxicity.toxicity(F.col("text"), nothing) >= 0.3).isEmpty()


def test_target_like_texts_lose_less(spark, docs, none, rows):
    marked = docs.select("doc_id", "text", ((F.col("lang") == "de") & (F.col("doc_id") % 2 == 0)).alias("in_target"))
    scored = scoring.score(marked).collect()
    found = {r.doc_id: r.difference for r in scored}
    assert sorted((r.doc_id, r.n_words) for r in scored) == sorted((i, len(scoring.words(t))) for i, t, _, _ in rows)
    german = [found[i] for i, t, la, _ in rows if la == "de" and i % 2 and len(t) > 60]
    english = [found[i] for i, t, la, _ in rows if la == "en" and i < 80 and len(t) > 60]
    assert max(german) < min(english)
    assert found[200] == found[201] == 0
    assert scoring.score(none.select("doc_id", "text", F.lit(True).alias("in_target"))).count() == 0
    nothing = scoring.score(docs.select("doc_id", "text", F.lit(False).alias("in_target")))
    assert nothing.where("target_loss != 0 or background_loss != 0 or difference != 0").isEmpty()


@pytest.mark.parametrize("part_chars", [1_000_000, 4_000])  # one part, and a grid of several
def test_losses_equal_brute_force_over_all_words(spark, part_chars):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(4000)]  # made-up words
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(150)]
    made = spark.createDataFrame([(i, t, i % 3 == 0) for i, t in enumerate(texts)], "doc_id long, text string, in_target boolean")
    pairs = [list(zip(["", *t.split()], t.split())) for t in texts]
    size = len({w for p in pairs for _, w in p})

    def losses(learnt):
        count = Counter(p for text in learnt for p in text)
        total, kinds, follows = Counter(), Counter(a for a, _ in count), Counter(b for _, b in count)
        for (a, _), n in count.items():
            total[a] += n
        rest = (0.75 * len(follows) + 1) / size
        lower = lambda b: (max(follows[b] - 0.75, 0) + rest) / (len(count) + 1)
        chance = lambda a, b: (max(count[a, b] - 0.75, 0) + 0.75 * kinds[a] * lower(b)) / total[a] if total[a] else lower(b)
        return [-sum(math.log(chance(a, b)) for a, b in text) / len(text) for text in pairs]

    found = {r.doc_id: r for r in scoring.score(made, part_chars=part_chars).collect()}
    fold = dict(made.select("doc_id", F.expr("pmod(xxhash64(text), 2)")).collect())
    for own in (0, 1):
        target, background = (losses([p for i, p in enumerate(pairs) if fold[i] != own and i % step == 0]) for step in (3, 1))
        mine = [i for i in range(150) if fold[i] == own]
        assert [found[i].target_loss for i in mine] == pytest.approx([target[i] for i in mine])
        assert [found[i].background_loss for i in mine] == pytest.approx([background[i] for i in mine])


def test_texts_inside_and_outside_a_random_target_score_alike(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(2000)]  # made-up words
    made = [(i, " ".join(rng.choices(vocabulary, k=60)), i % 4 == 0) for i in range(400)]
    scored = {r.doc_id: r.difference for r in scoring.score(spark.createDataFrame(made, "doc_id long, text string, in_target boolean")).collect()}
    inside, outside = [scored[i] for i in range(0, 400, 4)], [scored[i] for i in range(400) if i % 4]
    assert abs(sum(inside) / len(inside) - sum(outside) / len(outside)) < 0.05
    assert min(outside) < max(inside) and min(inside) < max(outside)


def test_background_losses_do_not_depend_on_the_size_of_the_target(docs):
    few, many = (scoring.score(docs.select("doc_id", "text", (F.col("doc_id") % n == 0).alias("in_target"))).collect() for n in (40, 2))
    assert {r.doc_id: r.background_loss for r in few} == pytest.approx({r.doc_id: r.background_loss for r in many})


@pytest.mark.parametrize("weights", [{"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 1, "b": 100, "c": 7}, {"a": 1.0, "b": 1.0}])
def test_every_stretch_is_within_one_block_of_the_target(weights):
    slots = mixing.shares(weights)
    order = mixing.one_period(slots)
    period = sum(slots.values())
    assert sorted(s for o in order.values() for s in o) == list(range(period)) and period == mixing.PERIOD
    for source, o in order.items():
        placed = 0
        for slot in range(period):
            assert abs(placed - slot * slots[source] / period) < 1
            placed += placed < len(o) and o[placed] == slot


def test_mix_keeps_all_rows_and_fills_every_slot_once(docs, none):
    mixed = mixing.mix(docs, {"s0": 2.0, "s1": 1.0, "absent": 5.0}, block_chars=500)
    assert mixed.count() == docs.count() and mixed.columns == [*docs.columns, "block", "slot"]
    assert mixed.groupBy("slot").agg(F.countDistinct("source", "block").alias("n")).where("n > 1").isEmpty()
    blocks = {"a": 10_000, "b": 3, "c": 77, None: 5}
    taken = []
    for source, runs in mixing.plan(blocks, {"a": 1.0, "b": 3.0}).items():
        ends = [r[0] for r in runs[1:]] + [blocks[source]]
        taken += [s + (b - f) // len(o) * p + int(o[(b - f) % len(o)]) for (f, s, o, p), e in zip(runs, ends) for b in range(f, e)]
    assert sorted(taken) == list(range(sum(blocks.values())))
    assert mixing.mix(none).count() == 0


def test_every_stretch_is_within_a_block_and_a_document_of_the_target(spark):
    rng = random.Random(4)
    sizes = [min(int(rng.paretovariate(1.1) * 100), 20_000) for _ in range(6000)]
    made = spark.createDataFrame([(i, "ab"[i % 2], "x" * (n - 1)) for i, n in enumerate(sizes)], "doc_id long, source string, text string")
    rows = mixing.mix(made, {"a": 1.0, "b": 1.0}, block_chars=5000).select("doc_id", "source", "slot").collect()
    for source in "ab":
        placed = sorted((r.slot, sizes[r.doc_id]) for r in rows if r.source == source)
        both = 2 * min(-(-sum(sizes[i::2]) // 5000) for i in (0, 1))  # slots until one source runs out
        total = at = 0
        for slot in range(both):
            assert abs(total - slot * 5000 / 2) < 5000 + max(sizes)
            while at < len(placed) and placed[at][0] == slot:
                total, at = total + placed[at][1], at + 1
