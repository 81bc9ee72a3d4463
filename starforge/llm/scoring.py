"""Cross-entropy difference of documents between a target and a background corpus.

Two bigram models with interpolated Kneser-Ney smoothing share the vocabulary of all
words in the corpus.  The background is counted over every document.  Discounts are
taken off whole counts, and only their proportions enter the models.  A document's
score is the mean, over its words, of target loss minus background loss: the lower,
the more it resembles the target.

Texts are dealt into two folds, equal ones into the same.  Each fold has models of its own,
and a text is scored by those of the other fold, so that its own words don't speak for it
and texts of the target compare with all others.

Word pairs are packed by blocks of documents and dealt to the parts of a square grid: the first
word names the row, the second one the column.  Each part holds all occurrences of its pairs and
few of all words, and a frequent word is spread over a whole row and column.  A part counts its
pairs and later scores them; in between, only one row for each word and part is exchanged.
The grid grows with the corpus, so no worker holds a whole model.

Words are compared by 64-bit hashes.  Null and empty texts have no words and score 0.
Without a target text in the other fold, both losses are 0.  Repeated rows and rows with
a null id are scored like any other, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.corpus import limit_batches

WORD = re.compile(r"[^\W\d_]+")
DISCOUNT = 0.75
#: Texts are dealt into two folds by their hash; each is scored by the models of the other one.
FOLDS = 2
#: Words of a block of documents, and most characters of text for each part of the grid.
BLOCK_WORDS = 3_000_000
PART_CHARS = 12_000_000

#: Models in the order of their counts: target and background of the first fold, then of the second.
MODELS = [f"{model}_{fold}" for fold in range(FOLDS) for model in ("target", "background")]
#: What is known of a word: its occurrences before others, and the different words after and before it.
WORD_COUNTS = [f"{m}_{what}" for what in ("total", "kinds", "follows") for m in MODELS]
PACKED = "block long, part int, words binary, firsts binary, seconds binary, docs binary, places binary, marks binary, ids array<string>, lengths array<long>"

SCORED = ["block", "ids", "lengths", "places", "target", "background"]


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def pack(values: np.ndarray, kind: str) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes())


def unpack(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def hashed_words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, one text after the other, and the number of words of each."""
    found = [words(t) for t in texts]
    codes, distinct = pd.factorize(np.array([*chain.from_iterable(found)], object))
    hashes = np.array([xxhash.xxh64_intdigest(w.encode()) for w in distinct], np.uint64)
    return hashes[codes], np.array([len(f) for f in found], np.int64)


def packed_pairs(block: int, hashes: np.ndarray, lengths: np.ndarray, marks: np.ndarray, side: int) -> Iterator[dict]:
    """The pairs of a block of documents, one row for each part that gets any."""
    before = np.concatenate((np.zeros(1, np.uint64), hashes[:-1]))[: len(hashes)]
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0  # stands before the first word
    doc = np.repeat(np.arange(len(lengths)), lengths)
    part = (before % np.uint64(side) * np.uint64(side) + hashes % np.uint64(side)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(side * side + 1))
    for p in np.flatnonzero(np.diff(edges)).tolist():
        chosen = order[edges[p] : edges[p + 1]]
        names, at = np.unique(np.concatenate((before[chosen], hashes[chosen])), return_inverse=True)
        first, second = at[: len(chosen)], at[len(chosen) :]
        by_pair = np.argsort(first * len(names) + second)
        places, local = np.unique(doc[chosen][by_pair], return_inverse=True)
        yield {
            "block": block,
            "part": p,
            "words": pack(np.diff(names, prepend=np.uint64(0)), "u8"),
            "firsts": pack(np.bincount(first, minlength=len(names)), "u4"),
            "seconds": pack(second[by_pair], "u4"),
            "docs": pack(local, "u4"),
            "places": pack(places, "u4"),
            "marks": pack(marks[places], "u1"),
        }


def packed_blocks(batches: Iterator[pd.DataFrame], side: int) -> Iterator[pd.DataFrame]:
    """Blocks of documents: a row with their ids and numbers of words, and their pairs for each part."""
    columns = [c.split()[0] for c in PACKED.split(", ")]
    block = TaskContext.get().partitionId() << 32

    def rows(waiting: list) -> Iterator[pd.DataFrame]:
        ids, marks, hashes, lengths = (np.concatenate(c) for c in zip(*waiting))
        about = {"block": block, "part": block % side**2, "ids": ids.tolist(), "lengths": lengths.tolist()}
        for row in chain([about], packed_pairs(block, hashes, lengths, marks, side)):
            yield pd.DataFrame([[row.get(c) for c in columns]], columns=columns, dtype=object)

    waiting, size = [], 0
    for batch in batches:
        hashes, lengths = hashed_words(batch["text"])
        waiting.append((batch["id"].to_numpy(object), batch["mark"].to_numpy(np.uint8), hashes, lengths))
        size += len(hashes) + len(batch)
        if size >= BLOCK_WORDS:
            yield from rows(waiting)
            waiting, size, block = [], 0, block + 1
    if waiting:
        yield from rows(waiting)


class Pairs:
    """The different word pairs of one part, and where they occur."""

    def __init__(self, rows: pd.DataFrame):
        names = [np.cumsum(unpack(w, "u8"), dtype=np.uint64) for w in rows["words"]]
        self.words = np.unique(np.concatenate(names))
        keys = []
        for own, firsts, seconds in zip(names, rows["firsts"], rows["seconds"]):
            at = np.searchsorted(self.words, own)
            keys.append(np.repeat(at, unpack(firsts, "u4")) * len(self.words) + at[unpack(seconds, "u4")])
        distinct, self.pair = np.unique(np.concatenate(keys), return_inverse=True)
        self.first, self.second = np.divmod(distinct, len(self.words))
        self.docs = [unpack(d, "u4") for d in rows["docs"]]
        self.marks = [unpack(m, "u1") for m in rows["marks"]]
        mark = np.concatenate([m[d] for m, d in zip(self.marks, self.docs)])
        seen = [np.bincount(self.pair[mark == m], minlength=len(distinct)) for m in range(2 * FOLDS)]  # mark: 2 * fold + in_target
        self.counts = {f"target_{f}": seen[2 * f + 1] for f in range(FOLDS)} | {f"background_{f}": seen[2 * f] + seen[2 * f + 1] for f in range(FOLDS)}


def count_words(rows: pd.DataFrame) -> pd.DataFrame:
    """``WORD_COUNTS`` of each word, as far as one part's pairs tell."""
    part, rows = rows["part"].iloc[0], rows[rows["ids"].isna()]
    if rows.empty:
        return pd.DataFrame(columns=["part", "word", *WORD_COUNTS])
    pairs = Pairs(rows)
    size, found = len(pairs.words), {"part": part, "word": pairs.words.view(np.int64)}
    for m, n in pairs.counts.items():
        found[f"{m}_total"] = np.bincount(pairs.first, n, size).astype(np.int64)
        found[f"{m}_kinds"] = np.bincount(pairs.first[n > 0], minlength=size)
        found[f"{m}_follows"] = np.bincount(pairs.second[n > 0], minlength=size)
    return pd.DataFrame(found)[["part", "word", *WORD_COUNTS]]


def pair_losses(pairs: Pairs, known: pd.DataFrame) -> dict[str, np.ndarray]:
    """Loss of each pair in each model, from the counts of all words in the part and the sums over all words beside them."""
    sums = known.iloc[0]
    known = known.set_index("word").loc[pairs.words.view(np.int64)]
    losses = {}
    for m, n in pairs.counts.items():
        if not sums[f"{m}_sum"] or not sums[f"target_{m[-1]}_sum"]:
            losses[m] = np.zeros(len(n))
            continue
        total, kinds = (known[f"{m}_{what}"].to_numpy()[pairs.first] for what in ("total", "kinds"))
        follows = known[f"{m}_follows"].to_numpy()[pairs.second]
        rest = (DISCOUNT * sums[f"{m}_words"] + 1) / sums["size"]
        lower = (np.maximum(follows - DISCOUNT, 0) + rest) / (sums[f"{m}_sum"] + 1)
        higher = (np.maximum(n - DISCOUNT, 0) + DISCOUNT * kinds * lower) / np.maximum(total, 1)
        losses[m] = -np.log(np.where(total > 0, higher, lower))
    return losses


def score(docs: DataFrame, id_col: str = "doc_id", part_chars: int = PART_CHARS) -> DataFrame:
    """``id_col, n_words, target_loss, background_loss, difference`` (means per word) of ``docs`` (``text``, ``in_target``)."""
    limit_batches(docs.sparkSession)
    side = 1 + math.isqrt((docs.agg(F.sum(F.length("text"))).first()[0] or 0) // part_chars)
    mark = 2 * F.pmod(F.xxhash64("text"), F.lit(FOLDS)) + F.coalesce("in_target", F.lit(False)).cast("int")
    marked = docs.select(F.col(id_col).cast("string").alias("id"), mark.cast("int").alias("mark"), "text")
    # Counting and scoring group the same rows alike, so Spark shuffles the texts' pairs once for both.
    pairs = marked.mapInPandas(lambda batches: packed_blocks(batches, side), PACKED).groupBy("part")

    counted = pairs.applyInPandas(count_words, ", ".join(["part int", "word long", *[f"{c} long" for c in WORD_COUNTS]]))
    # The list names the parts that need the word: a few bytes for each row or column of the grid.
    known = counted.groupBy("word").agg(*[F.sum(c).alias(c) for c in WORD_COUNTS], F.collect_list("part").alias("parts"))
    follows = [f(F.col(f"{m}_follows")).alias(f"{m}_{n}") for m in MODELS for n, f in (("sum", F.sum), ("words", lambda c: F.count_if(c > 0)))]
    # The largest row isn't needed; it keeps all columns, by which Spark sees that it can count the words once for both uses.
    sums = known.agg(F.struct(F.count_if(F.col("word") != 0).alias("size"), *follows, F.max(F.struct(*known.columns)).alias("largest")).alias("sums")).scalar()

    def score_part(rows: pd.DataFrame, known_words: pd.DataFrame) -> pd.DataFrame:
        about, rows = rows[rows["ids"].notna()], rows[rows["ids"].isna()]
        if rows.empty:
            return about.assign(target=None, background=None)[SCORED]
        found = Pairs(rows)
        losses, at, scored = pair_losses(found, known_words), 0, []
        for block, places, local, marks in zip(rows["block"], rows["places"], found.docs, found.marks):
            pair, fold = found.pair[at : at + len(local)], marks[local] // 2
            at += len(local)
            both = [np.bincount(local, np.where(fold == 0, losses[f"{m}_1"][pair], losses[f"{m}_0"][pair])) for m in ("target", "background")]
            scored.append((block, None, None, places, *[pack(b, "f4") for b in both]))
        scored += [(row.block, row.ids, row.lengths, None, None, None) for row in about.itertuples()]
        return pd.DataFrame(scored, columns=SCORED, dtype=object)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        about = rows[rows["ids"].notna()].iloc[0]
        n = np.asarray(about["lengths"], np.int64)
        sums = {"target": np.zeros(len(n)), "background": np.zeros(len(n))}
        for row in rows[rows["ids"].isna()].itertuples():
            places = unpack(row.places, "u4")
            for m, total in sums.items():
                total[places] += unpack(getattr(row, m), "f4")
        means = {f"{m}_loss": total / np.maximum(n, 1) for m, total in sums.items()}
        return pd.DataFrame({"id": list(about["ids"]), "n_words": n, **means})

    needed = known.select(F.explode("parts").alias("part"), "word", *WORD_COUNTS, sums.alias("sums")).select("part", "word", *WORD_COUNTS, *[F.col(f"sums.{c}") for c in ("size", *[f"{m}_{n}" for m in MODELS for n in ("sum", "words")])])
    scored = pairs.cogroup(needed.groupBy("part")).applyInPandas(score_part, "block long, ids array<string>, lengths array<long>, places binary, target binary, background binary")
    means = scored.groupBy("block").applyInPandas(add_up, "id string, n_words long, target_loss double, background_loss double")
    difference = (F.col("target_loss") - F.col("background_loss")).alias("difference")
    return means.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_words", "target_loss", "background_loss", difference)
