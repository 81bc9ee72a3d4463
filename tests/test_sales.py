"""The sales star's wide rows."""

from starforge.operators import joins
from starforge.plans import sales


def test_headers_are_looked_up_before_their_lines(spark, monkeypatch):
    tables = {
        "orders": spark.sql("SELECT id AS o_orderkey, if(id = 3, null, id % 2) AS o_custkey FROM range(5)"),
        "lineitem": spark.sql("SELECT id % 4 AS l_orderkey, id AS l_partkey, id % 3 AS l_suppkey FROM range(12)"),
        "customer": spark.sql("SELECT id AS c_custkey, 7 AS c_nationkey, 'a' AS c_mktsegment FROM range(1)"),
        "part": spark.sql("SELECT id AS p_partkey FROM range(10)"),
        "supplier": spark.sql("SELECT id AS s_suppkey FROM range(2)"),
    }
    looked_up = {}

    def lookup_join(rows, members, on, key, *args, **kwargs):
        looked_up[key] = "l_orderkey" in rows.columns
        return joins.lookup_join(rows, members, on, key, *args, **kwargs)

    monkeypatch.setattr(sales, "lookup_join", lookup_join)
    found = sales.wide_rows(tables, sales.SALES_STAR.tree).select("o_orderkey", "c_custkey", "p_partkey", "s_suppkey")
    assert looked_up == {"c_custkey": False, "p_partkey": True, "s_suppkey": True}
    expected = [(i % 4, 0 if i % 4 in (0, 2) else None, i if i < 10 else None, i % 3 if i % 3 < 2 else None) for i in range(12)]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [*expected, (4, 0, None, None)]))
