"""Toxicity scores from class-conditional Kneser-Ney models.

Two word models are learnt from labelled texts, one of toxic and one of ordinary
texts.  As in Kneser-Ney smoothing, a word counts by the number of different
words it follows, so a word repeated over and over, or a text copied many times,
weighs little; an absolute discount moves mass to a backoff distribution, which
both classes share.  A rare expression thus gets nearly the same likelihood from
either model, and only words with ample evidence tell the classes apart.  Words
are cut to their first letters, so inflected forms count together.

A text's evidence is the sum of the log-likelihood differences of its words that
clearly speak for the toxic model, divided by its length in words; a logistic
curve, fitted on the same labelled texts with their own counts taken out, turns
it into a score from 0 to 1.

The models learn from at most ``most_texts`` labelled texts, chosen by a hash of
their id; every text is scored.  Null and empty texts, and all texts when no toxic
or no ordinary text is known, get the score of a text without evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starforge.llm.corpus import bounded_sample, limit_batches
from starforge.session import materialize

WORD = re.compile(r"[^\W\d_]+")
STEM_LETTERS = 8
DISCOUNT = 0.75
#: Words that a stem follows, in either class, before it counts as evidence.
LEAST_CONTEXTS = 4
#: Log-likelihood difference, above that of an unknown word, that counts as evidence.
CLEAR = 1.5
#: Words added to a text's length, so that one word in a very short text isn't all of it.
ADDED_WORDS = 5


def stems(text: str | None) -> list[str]:
    return [w[:STEM_LETTERS] for w in WORD.findall((text or "").lower())]


def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each stem with the stem before it and its class, once a batch."""
    for batch in batches:
        for toxic, texts in batch.groupby("toxic")["text"]:
            pairs = set()
            for text in texts:
                words = stems(text)
                pairs.update(zip(words, ["", *words]))
            if pairs:
                stem, before = zip(*pairs)
                yield pd.DataFrame({"toxic": int(toxic), "stem": stem, "before": before})


class ToxicityModel:
    """Counts of the stems that matter, and the curve from evidence to score."""

    def __init__(self, counts: pd.DataFrame, totals: dict[str, float]):
        """``counts``: ``stem, toxic, ordinary`` (contexts in each class); ``totals``: sums and numbers of stems."""
        self.totals = totals
        self.counts = {s: (t, o) for s, t, o in counts.itertuples(index=False)}
        self.weights = {s: w for s, (t, o) in self.counts.items() if (w := self.weight(t, o))}
        self.slope, self.offset = 0.0, -20.0

    def weight(self, toxic: float, ordinary: float) -> float:
        """Evidence of a stem with these counts, 0 if it isn't clear."""
        n = self.totals
        if toxic + ordinary < LEAST_CONTEXTS or toxic < 1 or not n["ordinary"]:
            return 0.0

        def likelihood(count: float, of: str, shared: float) -> float:
            return (max(count - DISCOUNT, 0) + DISCOUNT * n[f"{of}_stems"] * shared) / n[of]

        both = n["toxic"] + n["ordinary"]
        unknown = DISCOUNT / both
        shared = (toxic + ordinary - DISCOUNT) / both + unknown
        known = np.log(likelihood(toxic, "toxic", shared) / likelihood(ordinary, "ordinary", shared))
        other = np.log(likelihood(0, "toxic", unknown) / likelihood(0, "ordinary", unknown))
        return float(known - other) if known - other > CLEAR else 0.0

    def evidence(self, text: str | None) -> float:
        words, weights = stems(text), self.weights
        return sum([weights[w] for w in words if w in weights]) / (len(words) + ADDED_WORDS)

    def own_evidence(self, text: str | None, toxic: int) -> float:
        """Evidence of a text the model has learnt from, without what it added itself."""
        words, total = stems(text), 0.0
        own: dict[str, set] = {}
        for word, before in zip(words, ["", *words]):
            if word in self.counts:
                own.setdefault(word, set()).add(before)
        left = {w: self.weight(self.counts[w][0] - toxic * len(b), self.counts[w][1] - (1 - toxic) * len(b)) for w, b in own.items()}
        for word in words:
            total += left.get(word, 0.0)
        return total / (len(words) + ADDED_WORDS)

    def fit_curve(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression of one feature by Newton's method, lightly regularized."""
        x = np.column_stack([evidence * 100, np.ones(len(evidence))])
        w, keep = np.zeros(2), np.diag([1e-2, 1e-3])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (toxic - p) - keep @ w)
            w += np.clip(step, -2, 2)
        self.slope, self.offset = float(max(w[0], 0)), float(w[1])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * 100 * self.evidence(text) + self.offset, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", most_texts: int = 10_000) -> ToxicityModel:
    """Learn from ``docs`` (``id_col``, ``text``) and ``labels`` (``id_col``, ``toxic`` 0 or 1; others are ignored)."""
    limit_batches(docs.sparkSession)
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("toxic").cast("int").alias("toxic"))
    sample = F.broadcast(bounded_sample(usable, id_col, most_texts))
    texts = materialize(docs.select(id_col, "text").join(sample, id_col).select("text", "toxic"))
    found = texts.mapInPandas(contexts, "toxic int, stem string, before string").distinct()
    counts = materialize(found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")))
    totals = counts.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("toxic", "ordinary")],
        *[F.count(F.when(F.col(c) > 0, 1)).cast("double").alias(f"{c}_stems") for c in ("toxic", "ordinary")],
    ).first().asDict()
    known = counts.where((F.col("toxic") >= 2) & (F.col("toxic") + F.col("ordinary") >= LEAST_CONTEXTS))
    # A stem that is no more frequent in toxic texts than in ordinary ones can't be evidence.
    share = F.col("toxic") * F.lit(totals["ordinary"]) >= F.col("ordinary") * F.lit(totals["toxic"])
    model = ToxicityModel(known.where(share).select("stem", "toxic", "ordinary").toArrow().to_pandas(), totals)

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"toxic": b["toxic"], "evidence": [model.own_evidence(t, y) for t, y in zip(b["text"], b["toxic"])]})

    if totals["toxic"] and totals["ordinary"]:
        points = texts.mapInPandas(seen, "toxic int, evidence double").toArrow().to_pandas()
        model.fit_curve(points["evidence"].to_numpy(), points["toxic"].to_numpy())
    return model


def toxicity(text: Column, model) -> Column:
    """Score of a text from 0 to 1; ``model`` is what ``fit`` returned, broadcast."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.value.score(t) for t in texts], dtype="float64")

    return score(text)
