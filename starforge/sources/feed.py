"""The delimited product file feed.

Feed files arrive as raw lines (``file_path, line_no, line``).  Line 1 of a
file is its header; data lines are split on ``;`` where a field wrapped in
double quotes may hold ``;`` and doubled quotes.  Fields are aligned to
columns by header name (files may order columns differently), typed
strictly, and lines that fail are quarantined with a reason.

Everything is column expressions plus one join of each data line to its
file's header row; the header table has one row per file and is broadcast
only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import bounded_broadcast

# A field is either a quoted run (doubled quotes inside) or anything up to
# the next separator; every field is followed by ';' once one is appended.
# The quantifiers don't give back what they took, so long fields need no stack.
FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^;]*);'
QUOTED_PATTERN = '^"[^"]*+(?:""[^"]*+)*+"$'
INTEGER_PATTERN = "^[+-]?[0-9]+$"
PRICE_PATTERN = "^[0-9]+([.][0-9]{0,2})?$"

PRODUCT_COLUMNS = (
    ("product_id", "bigint"),
    ("product_name", "string"),
    ("supplier_id", "bigint"),
    ("category_id", "bigint"),
    ("quantity_per_unit", "string"),
    ("unit_price", "decimal(18,2)"),
    ("units_in_stock", "int"),
    ("units_on_order", "int"),
    ("reorder_level", "int"),
    ("discontinued", "int"),
)


def split_fields(line: Column) -> Column:
    """Raw fields of a ``;``-separated line (quoted fields still quoted)."""
    return F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(FIELD_PATTERN), 1)


def _unquoted_array(fields: Column) -> Column:
    return F.transform(
        fields,
        lambda f: F.when(f == "", F.lit(None)).otherwise(
            F.when(
                f.rlike(QUOTED_PATTERN),
                F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
            ).otherwise(f)
        ),
    )


def parse_lines(lines: DataFrame, columns=PRODUCT_COLUMNS, max_files: int = 1_000_000) -> DataFrame:
    """All non-empty data lines, parsed: fields by name, counts and validity.

    Output: ``file_path, line_no, line, field_count_ok, values_ok`` and one
    typed column per entry of ``columns`` (NULL where the line is bad).
    """
    split = lines.withColumn("_fields", _unquoted_array(split_fields(F.col("line"))))
    headers = split.filter(F.col("line_no") == 1).select(
        "file_path", F.col("_fields").alias("_header")
    )
    headers = bounded_broadcast(headers, max_files)
    data = split.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(headers, "file_path", "inner")
    count_ok = F.size("_fields") == F.size("_header")
    values_ok = F.lit(True)
    typed = []
    for name, spark_type in columns:
        # Position of the column in this file's header; absent columns stay NULL.
        pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        text = F.when(count_ok & (pos > 0), F.element_at(F.col("_fields"), pos))
        values_ok = values_ok & F.coalesce(_valid(text, spark_type), F.lit(False))
        typed.append(_typed(text, spark_type).alias(name))
    return joined.select(
        "file_path",
        "line_no",
        "line",
        count_ok.alias("field_count_ok"),
        (count_ok & values_ok).alias("values_ok"),
        *typed,
    )


def _valid(text: Column, spark_type: str) -> Column:
    if spark_type in ("bigint", "int"):
        ok = text.rlike(INTEGER_PATTERN) & _typed(text, spark_type).isNotNull()
    elif spark_type.startswith("decimal"):
        ok = text.rlike(PRICE_PATTERN) & _typed(text, spark_type).isNotNull()
    else:
        ok = F.lit(True)
    return text.isNull() | ok


def _typed(text: Column, spark_type: str) -> Column:
    if spark_type == "string":
        return text
    return text.try_cast(spark_type)


def good_rows(lines: DataFrame, columns=PRODUCT_COLUMNS) -> DataFrame:
    """Typed rows of the lines that parse: ``file_path, line_no`` and the columns."""
    parsed = parse_lines(lines, columns)
    return parsed.filter("values_ok").select("file_path", "line_no", *[n for n, _ in columns])


def rejected_lines(lines: DataFrame, columns=PRODUCT_COLUMNS) -> DataFrame:
    """Lines that fail, unchanged, with ``field_count`` or ``bad_value`` as reason."""
    parsed = parse_lines(lines, columns)
    return parsed.filter(~F.col("values_ok")).select(
        "file_path",
        "line_no",
        "line",
        F.when(F.col("field_count_ok"), F.lit("bad_value")).otherwise(F.lit("field_count")).alias("reason"),
    )


def data_rows_per_file(lines: DataFrame, columns=PRODUCT_COLUMNS) -> DataFrame:
    """Per file: good data rows, and whether a write happens (only when > 0)."""
    files = lines.select("file_path").distinct()
    good = good_rows(lines, columns).groupBy("file_path").agg(F.count(F.lit(1)).alias("data_rows"))
    out = files.join(good, "file_path", "left").select(
        "file_path", F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows")
    )
    return out.withColumn("written", F.col("data_rows") > 0)
