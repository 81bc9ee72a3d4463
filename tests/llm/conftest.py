"""A small invented corpus with the rows that operators must cope with."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, key string, fingerprint string"

WORDS = {
    "en": "the of and house river stone morning walked quietly under bridge many people there with light".split(),
    "de": "der und nicht strasse wasser morgen ging langsam unter brücke viele leute dort mit licht schön".split(),
}


def invented(rng: random.Random, lang: str, words: int) -> str:
    lines, left = [], words
    while left > 0:
        n = min(left, rng.randint(5, 40))
        lines.append(" ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "x", "er", "ing"]) for _ in range(n)))
        left -= n
    return "\n".join(lines)


@pytest.fixture(scope="session")
def rows():
    """(id, text, language, source); the texts are made up for the tests."""
    rng = random.Random(7)
    out = [(i, invented(rng, "en" if i % 3 else "de", rng.randint(1, 200)), "en" if i % 3 else "de", f"s{i % 4}") for i in range(80)]
    out += [(100 + i, out[5][1].upper() if i % 2 else out[5][1], "en", "s0") for i in range(20)]  # a large group of copies
    out += [(200, None, None, None), (201, "", "en", "s1"), (202, " \n\t ", None, "s1"), (203, "12 34 !?", "en", None)]
    out += [out[0], out[0], (300, "a", "en", "s9"), (301, "long " * 30_000, "en", "s0"), (302, "ß€ 😀 ▁ <|endoftext|> it's", None, "s2")]
    return out


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The corpus with extra columns whose names the operators use themselves."""
    full = [(i, t, la, s, None if t is None else len(t), "x", "y", "z") for i, t, la, s in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
