"""Personal data against plain regular expressions, and what the trees add."""

from __future__ import annotations

import random
import re

from starforge.llm import personal_data

#: Made-up fragments that meet special cases of the patterns.
PARTS = ["a@b.c", "x.y@z-1.co.uk", "%@q.r", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (864) 555-0138"]
PARTS += [" ", "é", "😀", ".", "-", "+", "@", "9", "12", "\n", "word ", "--", "1234567", "(("]


def digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def luhn(match: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits(match)))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(m)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def plain(text: str | None) -> str:
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, holds) in PATTERNS.items() for m in re.finditer(p, text or "") if holds(m[0]))


def test_certain_spans_equal_plain_patterns(spark, docs, none, rows):
    rng = random.Random(1)
    made = [(i, "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14)))) for i in range(1500)] + [(None, None), (1, ""), (1, "")]
    found = personal_data.find_personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted(r.base for r in found) == sorted(plain(t) for _, t in made)
    assert all(r.n_email + r.n_ip + r.n_card + r.n_phone == len([s for s in r.base.split(",") if s]) for r in found)
    assert sorted(r.base for r in personal_data.find_personal_data(docs).collect()) == sorted(plain(t) for _, t, _, _ in rows)
    assert personal_data.find_personal_data(none).count() == 0


def test_long_runs_of_signs_take_linear_time(spark):
    long = ["1" * 200_000, "a." * 100_000 + "@", "1 " * 100_000, "+" * 50_000 + "1"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(long)), "doc_id long, text string"))
    assert {r.spans for r in found.collect()} == {""}


def test_trees_add_phone_numbers_without_country_code(spark):
    rng = random.Random(2)  # made-up numbers
    number = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04}"
    made = [(i, f"reach +1 {number()} today, ticket {rng.randint(10**7, 10**8)} is closed") for i in range(400)]
    made += [(1000, "reach (212) 555-0100 today"), (1001, "ticket 12345678 is closed")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert (found[1000].base, found[1000].spans) == ("", "phone:6:20")
    assert found[1001].spans == "" and all(found[i].spans == found[i].base for i in range(400))
