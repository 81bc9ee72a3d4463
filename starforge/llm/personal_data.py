"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find the spans that are certain.  Besides, generous generators propose
everything that looks like an address or a number, overlaps included, and boosted trees
decide from its format and the letters around it whether it is personal data of some
kind that the strict patterns miss, such as a phone number without its country code.

The trees learn from the corpus itself: a candidate inside a certain span counts as an
example of its kind, and all others as counterexamples.  What makes the strict patterns
strict (a leading plus sign) isn't among the features.  Each kind has its own trees.  They
are fitted on how often each combination of features occurs, for the ``most_patterns``
most frequent combinations.  A kind's spans count from the lowest score above which at least
``PRECISION`` of the candidates are examples, among the documents that the trees learnt from
and among the quarter that they didn't.  Without such a score, or with fewer than
``LEAST_EXAMPLES`` examples, nothing is added for a kind.

Everything but the fit on these few counts runs as column expressions.  Null texts count
as empty and have no spans; equal texts get equal spans; an empty table gives an empty
result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.corpus import text_or_empty
from starforge.session import materialize

#: The kinds of personal data, in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"
#: Addresses start where their first sign can't belong to what stands before, so that long words and numbers are read once.
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Runs of the signs that numbers consist of; every match of the three patterns above lies within one.
NUMBERS = r"[0-9+(][\x20().0-9+-]{6,}+"
BYTE = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"

#: Words with an at sign; every e-mail address lies within one.
ADDRESSES = r"(?<!\S)[^\s@]*+@\S*+"

#: Generators: anything around an at sign, any digits with signs between them, and the last two groups of a number with what stands before them.
ADDRESS_LIKE = r"(?<![^@])[^@]++@[^@]++"
NUMBER_LIKE = (r"\(?[0-9](?:[\x20().-]{0,3}[0-9]){6,}+", r"\(?[0-9]{2,5}+\)?[\x20.-][0-9]{3,4}+[\x20.-][0-9]{3,4}+")
#: Letters before and after a candidate that count as its context.
CONTEXT = 12
CUES = r"(?i)(?:mail|tel|phone|fone|call|fax|mobil\w*|card|karte|carte|tarjeta|\bip|host|addr\w*)\W*$"

ROUNDS, RATE, SMOOTH = 30, 0.3, 1.0
PRECISION, LEAST_EXAMPLES = 0.99, 50
FOLDS = 4


def split_at(text: Column, pattern: str) -> Column:
    """What stands between the matches of a pattern: lengths, and the letters next to them."""
    return F.transform(
        F.split(text, pattern, -1),
        lambda g: F.struct(F.length(g).alias("length"), F.right(g, F.lit(CONTEXT)).alias("tail"), F.left(g, F.lit(CONTEXT)).alias("head")),
    )


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


SPAN = "array<struct<start:int,end:int,match:string,before:string,after:string>>"


def spans(gaps: Column, found: Column) -> Column:
    """Start, end (exclusive), text and context of each match, from :func:`split_at` and :func:`matches`."""
    following = F.transform(F.slice(gaps, F.lit(2), F.size(gaps)), lambda g: g["head"])
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("match"), following.alias("after"))

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]["length"]
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"), pair["gap"]["tail"].alias("before"), pair["after"].alias("after"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    placed = F.aggregate(F.slice(pairs, F.lit(1), F.size(found)), F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), place)
    return placed["spans"]


def within_runs(runs: DataFrame, patterns: dict[str, tuple[str, Column]]) -> DataFrame:
    """``runs`` with an array of matches for each pattern, placed in the whole text.

    ``patterns`` has a pattern and whether a run is searched for it, by the name of the new column.
    """
    kept = [c for c in runs.columns if c not in patterns]
    none, no_gaps = F.array().cast("array<string>"), F.array().cast("array<struct<length:int,tail:string,head:string>>")
    read = []
    for name, (pattern, applies) in patterns.items():
        read.append(F.when(applies, split_at(F.col("run.match"), pattern)).otherwise(no_gaps).alias(f"{name}_gaps"))
        read.append(F.when(applies, matches(F.col("run.match"), pattern)).otherwise(none).alias(f"{name}_found"))
    found = runs.select(*kept, *read).select(*kept, *[spans(F.col(f"{n}_gaps"), F.col(f"{n}_found")).alias(n) for n in patterns])

    def placed(s: Column) -> Column:
        return F.struct(
            (F.col("run.start") + s["start"]).alias("start"),
            (F.col("run.start") + s["end"]).alias("end"),
            s["match"].alias("match"),
            F.right(F.concat(F.col("run.before"), s["before"]), F.lit(CONTEXT)).alias("before"),
            F.left(F.concat(s["after"], F.col("run.after")), F.lit(CONTEXT)).alias("after"),
        )

    return found.select(*kept, *[F.transform(n, placed).alias(n) for n in patterns])


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the check digit of a number of at most 19 digits is right."""
    number = F.reverse(digits(match))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, i, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    short = F.length(number).between(2, 19)
    return F.when(short, F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0).otherwise(False)


def is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.rlike(BYTE))


CERTAIN = {
    "email": (EMAIL, lambda m: F.lit(True)),
    "ip": (IP, is_ip),
    "card": (CARD, lambda m: F.length(digits(m)).between(16, 19) & passes_luhn(m)),
    "phone": (PHONE, lambda m: F.length(digits(m)).between(8, 15)),
}

#: What the trees see of a candidate: its format, then its context; all are small whole numbers.
FEATURES = {
    "digits": lambda s: F.least(F.length(digits(s["match"])), F.lit(24)),
    "groups": lambda s: F.least(F.size(matches(s["match"], "[0-9]+")), F.lit(9)),
    "brackets": lambda s: s["match"].contains("("),
    "dots": lambda s: s["match"].contains("."),
    "dashes": lambda s: s["match"].contains("-"),
    "spaces": lambda s: s["match"].contains(" "),
    "checked": lambda s: passes_luhn(s["match"]),
    "bytes": lambda s: (F.size(F.split(s["match"], r"\.")) == 4) & is_ip(s["match"]),
    "address": lambda s: s["match"].contains("@"),
    "domain": lambda s: s["match"].rlike(r"@[\p{L}0-9.-]+\.\p{L}{2,}+\W*+$"),
    "joined_before": lambda s: s["before"].rlike(r"[\p{L}0-9_=\"'/.-]$"),
    "joined_after": lambda s: s["after"].rlike(r"^[\p{L}0-9_\"'/]"),
    "cue": lambda s: s["before"].rlike(CUES),
}


class Trees:
    """Boosted trees of two levels for one kind, and the score from which they count."""

    def __init__(self):
        self.base, self.trees, self.least = 0.0, [], float("inf")

    def fit(self, x: np.ndarray, n: np.ndarray, hits: np.ndarray) -> None:
        """Logistic boosting; ``n`` and ``hits`` are the candidates and examples of each row of features."""
        self.base = float(np.log((hits.sum() + 0.5) / (n.sum() - hits.sum() + 0.5)))
        score = np.full(len(x), self.base)
        cuts = [(f, c) for f in range(x.shape[1]) for c in np.unique(x[:, f])[:-1].tolist()]
        below = np.array([x[:, f] <= c for f, c in cuts]).reshape(len(cuts), len(x))
        for _ in range(ROUNDS if cuts else 0):
            p = 1 / (1 + np.exp(-score))
            slope, bend = hits - n * p, n * p * (1 - p)

            def best(rows: np.ndarray) -> int:
                left, right = below & rows, ~below & rows
                return int(sum((side @ slope) ** 2 / (side @ bend + SMOOTH) for side in (left, right)).argmax())

            def leaf(rows: np.ndarray) -> float:
                return float(RATE * slope[rows].sum() / (bend[rows].sum() + SMOOTH))

            top = best(np.ones(len(x), bool))
            sides = []
            for rows in (below[top], ~below[top]):
                cut = best(rows)
                ends = [rows & below[cut], rows & ~below[cut]]
                sides.append((cuts[cut], leaf(ends[0]), leaf(ends[1])))
                for end, value in zip(ends, sides[-1][1:]):
                    score[end] += value
            self.trees.append((cuts[top], *sides))

    def expression(self, features: str) -> str:
        """SQL for the log odds of a candidate with this array of features."""
        parts = [f"{self.base}D"]
        for (f, c), *sides in self.trees:
            inner = [f"IF({features}[{g}] <= {d}, {low}D, {high}D)" for (g, d), low, high in sides]
            parts.append(f"IF({features}[{f}] <= {c}, {inner[0]}, {inner[1]})")
        return " + ".join(parts)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The same for rows of features."""
        total = np.full(len(x), self.base)
        for (f, c), *sides in self.trees:
            inner = [np.where(x[:, g] <= d, low, high) for (g, d), low, high in sides]
            total += np.where(x[:, f] <= c, *inner)
        return total

    def reliable_from(self, x: np.ndarray, n: np.ndarray, hits: np.ndarray) -> float:
        """The lowest score above which enough candidates are examples."""
        score = self.scores(x)
        order = np.argsort(-score, kind="stable")
        last = np.append(np.diff(score[order]) != 0, True)  # rows with one score stand or fall together
        right = np.cumsum(hits[order]) >= PRECISION * np.cumsum(n[order])
        good = np.flatnonzero(last & right & (np.cumsum(hits[order]) > 0))
        return float(score[order][good[-1]]) if len(good) else float("inf")


def fit(candidates: DataFrame, most_patterns: int = 10_000) -> dict[str, Trees]:
    """Trees of each kind from ``candidates`` (``fold``, ``features``, place of the ``kind`` or null)."""
    hits = [F.count_if(F.col("kind") == k).alias(name) for k, name in enumerate(KINDS)]
    counts = candidates.groupBy("fold", "features").agg(F.count("*").alias("n"), *hits)
    rows = counts.orderBy(F.desc("n"), "fold", "features").limit(most_patterns).collect()
    x = np.array([r.features for r in rows], np.int64).reshape(len(rows), len(FEATURES))
    n, held_out = np.array([r.n for r in rows], float), np.array([r.fold == 0 for r in rows], bool)
    models = {}
    for kind in KINDS:
        found = np.array([r[kind] for r in rows], float)
        model = Trees()
        if found[~held_out].sum() >= LEAST_EXAMPLES:
            model.fit(x[~held_out], n[~held_out], found[~held_out])
            model.least = max(model.reliable_from(x[fold], n[fold], found[fold]) for fold in (held_out, ~held_out))
        models[kind] = model
    return models


def of_kind(found: Column, kind: int) -> Column:
    return F.filter(found, lambda s: s["kind"] == kind)


def confirmed(kind: str, holds: Callable[[Column], Column]) -> Column:
    """The matches in the column of a kind that pass its test."""
    found = F.filter(kind, lambda s: holds(s["match"]))
    return F.transform(found, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def wins(a: Column, b: Column) -> Column:
    """Of spans that overlap, the longest stays, then the first one."""
    return F.struct(a["end"] - a["start"], -a["start"], -a["kind"]) > F.struct(b["end"] - b["start"], -b["start"], -b["kind"])


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", F.element_at(F.lit(list(KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the number of certain spans of each kind (``n_email`` ...), and two lists of spans.

    ``base`` lists the certain spans and ``spans`` those that the trees add too.  Places are counted in
    characters from 0, the end exclusive.
    """
    text = text_or_empty(text_col)
    # Gaps and matches are columns of their own, so that each pattern reads a text twice and no more.
    read = docs.select(
        F.col(id_col).alias("id"),
        split_at(text, NUMBERS).alias("number_gaps"),
        matches(text, NUMBERS).alias("numbers"),
        F.when(text.contains("@"), split_at(text, ADDRESSES)).alias("address_gaps"),
        F.when(text.contains("@"), matches(text, ADDRESSES)).alias("addresses"),
    )
    runs = [F.coalesce(spans(F.col(gaps), F.col(found)), F.array().cast(SPAN)) for gaps, found in (("number_gaps", "numbers"), ("address_gaps", "addresses"))]
    located = materialize(read.select("id", runs[0].alias("numbers"), runs[1].alias("addresses")))
    located = located.withColumn("key", F.monotonically_increasing_id())  # stays the same, since the rows are stored

    # Certain spans and candidates can only overlap within one run.
    each = located.select("key", F.explode("numbers").alias("run"), F.lit(True).alias("number"))
    each = each.unionByName(located.select("key", F.explode("addresses").alias("run"), F.lit(False).alias("number")))
    number, address = F.col("number"), ~F.col("number")
    patterns = {kind: (pattern, address if kind == "email" else number) for kind, (pattern, _) in CERTAIN.items()}
    patterns |= {"like_address": (ADDRESS_LIKE, address), "like_number": (NUMBER_LIKE[0], number), "like_groups": (NUMBER_LIKE[1], number)}
    searched = within_runs(each, patterns).select(
        "key",
        F.col("run.start").alias("run"),
        F.concat(*[confirmed(kind, holds) for kind, (_, holds) in CERTAIN.items()]).alias("certain"),
        F.concat("like_address", "like_number", "like_groups").alias("candidates"),
    )
    searched = materialize(searched)
    candidate = searched.select("key", "run", "certain", F.explode("candidates").alias("c"))
    c = F.col("c")
    inside = F.filter("certain", lambda s: (s["start"] <= c["start"]) & (c["end"] <= s["end"]))
    judged = materialize(
        candidate.select(
            "key",
            "run",
            c["start"].alias("start"),
            c["end"].alias("end"),
            F.array(*[f(c).cast("int") for f in FEATURES.values()]).alias("features"),
            F.array_min(F.transform(inside, lambda s: s["kind"])).alias("kind"),
            (~F.exists("certain", lambda s: overlaps(c, s))).alias("free"),
        )
    )
    fold = F.pmod(F.xxhash64("key"), F.lit(FOLDS))
    models = fit(judged.select(fold.alias("fold"), "features", "kind"))

    nothing = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    likely = [F.when(F.expr(f"{m.expression('features')} >= {m.least}D"), F.lit(k)) for k, m in enumerate(models[name] for name in KINDS) if m.least < float("inf")]
    chosen = judged.where("free").select("key", "run", F.explode(F.array_compact(F.array(F.lit(None).cast("int"), *likely))).alias("kind"), "start", "end")
    by_run = chosen.groupBy("key", "run").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    kept = F.filter("added", lambda a: ~F.exists("added", lambda b: overlaps(a, b) & wins(b, a)))
    spans_of = searched.select("key", "certain", nothing.alias("added")).unionByName(by_run.select("key", nothing.alias("certain"), kept.alias("added")))
    by_text = spans_of.groupBy("key").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("certain", "added")])
    whole = located.select("id", "key").join(by_text, "key", "left").select("id", *[F.coalesce(c, nothing).alias(c) for c in ("certain", "added")])
    return whole.select(
        F.col("id").alias(id_col),
        *[F.size(of_kind(F.col("certain"), k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)],
        listed(F.col("certain")).alias("base"),
        listed(F.concat("certain", "added")).alias("spans"),
    )
