"""The next document in order of id, without sorting all documents in one task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starforge.llm.corpus import limit_batches

#: Where null ids stand.
LOWEST = -(1 << 63)


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text, next_text``: each text with that of the next smaller id; the last one's next is the first.

    Ids are cut into ranges of about equal numbers of rows.  The first document of
    each range also goes to the range before it, where it ends the order.  Rows with
    the same id come in order of their text, null ids last; null texts count as empty.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col), F.lit(LOWEST)).alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))
    steps = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    edges = np.unique(np.array(rows.agg(F.percentile_approx("key", steps, F.lit(10 * ranges))).first()[0] or [], np.int64))

    @pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(np.int64), side="left").astype(np.int32))

    heads = sorted(rows.select("key").groupBy(range_of("key").alias("range")).agg(F.max("key")).collect())
    before = [(int(key), int(heads[(i + 1) % len(heads)][0])) for i, (_, key) in enumerate(heads)]
    guests = rows.join(F.broadcast(spark.createDataFrame(before, "key long, range int")), "key")
    together = rows.select("id", "key", "text", range_of("key").alias("range"), F.lit(False).alias("guest")).unionByName(
        guests.select("id", "key", "text", "range", F.lit(True).alias("guest"))
    )
    order = Window.partitionBy("range").orderBy("guest", F.desc("key"), "text")
    return together.withColumn("next_text", F.lead("text").over(order)).where(~F.col("guest")).select(F.col("id").alias(id_col), "text", "next_text")
