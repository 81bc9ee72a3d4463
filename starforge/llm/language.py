"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of its letter n-grams (one to three bytes,
hashed into a fixed number of buckets) of length one.  Each language is
described by several centroids, clustered from labelled texts, so that a
language may have several kinds of text.  A text takes the language of the
centroid with the highest cosine; ``is_typical`` is false where even that one is
farther away than nearly all of its own training texts were.

The centroids are fitted on at most ``texts_per_language`` texts of each
language, chosen by a hash of their id; every text is classified.  A text that
is null or has no letter gets ``und``, as does every text when there is nothing
to learn from.  Rows without a language or text teach nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starforge.llm.corpus import limit_batches
from starforge.session import materialize

UNDETERMINED = "und"
#: Buckets of n-grams.
BUCKETS = 4096
CENTROIDS = 4
ROUNDS = 8
#: Share of a centroid's training texts that count as typical of it.
TYPICAL = 0.995
LETTER = regex.compile(r"\p{L}")
#: Bytes that aren't letters read as spaces.
SPACED = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur."""
    one = np.frombuffer(b" " + text.lower().encode().translate(SPACED) + b" ", np.uint8).astype(np.uint32)
    two = one[:-1] * np.uint32(257) + one[1:]
    three = two[:-1] * np.uint32(263) + one[2:]
    mixed = np.concatenate((one, two + np.uint32(1 << 20), three + np.uint32(1 << 27))) * np.uint32(2654435761)
    return np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)


def unit_vector(text: str, idf: np.ndarray) -> np.ndarray:
    vector = np.sqrt(gram_counts(text), dtype=np.float32) * idf
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def document_frequencies(batches):
    """Texts of a partition that hold each bucket, and how many texts there are."""
    seen, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            seen += gram_counts(text) > 0
            texts += 1
    yield pd.DataFrame({"texts": [texts], "seen": [seen]})


def cluster(vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and the least cosine of each one's typical members."""
    chosen = [0]
    while len(chosen) < min(most, len(vectors)):  # start from texts far from each other
        chosen.append(int((vectors @ vectors[chosen].T).max(1).argmin()))
    centroids = vectors[chosen]
    for _ in range(ROUNDS):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = [vectors[nearest == k].sum(0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))]
        centroids = np.array([s / max(float(np.linalg.norm(s)), 1e-9) for s in sums], np.float32)
    near = vectors @ centroids.T
    nearest, best = near.argmax(1), near.max(1)
    least = [np.quantile(best[nearest == k], 1 - TYPICAL) if (nearest == k).any() else 1.0 for k in range(len(centroids))]
    return centroids, np.array(least, np.float32)


def fit(labelled: DataFrame, id_col: str = "doc_id", texts_per_language: int = 1000) -> dict:
    """Centroids of the languages of ``labelled`` (``id_col``, ``text``, ``lang``), a few hundred KB in all."""
    limit_batches(labelled.sparkSession)
    spread = 16  # a frequent language is ranked in several parts
    order = F.xxhash64(F.lit("lang"), F.col(id_col))
    part = Window.partitionBy("lang", F.pmod(order, F.lit(spread))).orderBy(order, id_col)
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    picked = usable.select(id_col, "lang").withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= texts_per_language // spread)
    picked = picked.select(id_col, "lang").distinct()
    sample = materialize(usable.join(F.broadcast(picked), [id_col, "lang"]).select("lang", "text"))
    parts = sample.mapInPandas(document_frequencies, "texts long, seen array<long>").toArrow().to_pandas()
    texts = int(parts["texts"].sum()) if len(parts) else 0
    if not texts:
        return {"languages": [], "idf": np.ones(BUCKETS, np.float32)}
    idf = np.log((1 + texts) / (1 + np.sum(parts["seen"].to_list(), axis=0))).astype(np.float32) + np.float32(0.1)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.array([unit_vector(t, idf) for t in group["text"]], np.float32)
        found, least = cluster(vectors, CENTROIDS)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(found), "least": least})

    found = sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>, least float").toArrow().to_pandas().sort_values("lang", kind="stable")
    return {
        "languages": found["lang"].to_list(),
        "centroids": np.array(found["centroid"].to_list(), np.float32),
        "least": found["least"].to_numpy(np.float32),
        "idf": idf,
    }


def identify(text: Column, model) -> Column:
    """Struct ``lang, score, is_typical`` of a text; ``model`` is what ``fit`` returned, broadcast."""

    @pandas_udf("lang string, score double, is_typical boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        m, rows = model.value, []
        for text in texts:
            if not text or not m["languages"] or not LETTER.search(text):
                rows.append((UNDETERMINED, 0.0, False))
                continue
            cosines = m["centroids"] @ unit_vector(text, m["idf"])
            best = int(cosines.argmax())
            rows.append((m["languages"][best], min(1.0, max(0.0, float(cosines[best]))), bool(cosines[best] >= m["least"][best])))
        return pd.DataFrame(rows, columns=["lang", "score", "is_typical"])

    return nearest(text)
