"""Row comparison expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(old: Column, new: Column, null_safe: bool = True) -> Column:
    """True when two values differ.

    Null-safe: NULL versus a value differs, NULL versus NULL is equal.
    Otherwise (SQL ``<>`` semantics): only two non-NULL unequal values differ.
    """
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def any_changed(pairs: Sequence[tuple[Column, Column]], null_safe: bool = True) -> Column:
    """OR of :func:`differs` over (old, new) pairs; False for no pairs."""
    out = F.lit(False)
    for old, new in pairs:
        out = out | differs(old, new, null_safe)
    return out


def differing_fields(pairs: Sequence[tuple[str, Column, Column]]) -> Column:
    """Array of the names whose (old, new) values differ null-safely, in order."""
    flags = [F.when(differs(old, new), F.lit(name)) for name, old, new in pairs]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
