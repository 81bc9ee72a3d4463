-- Sales lines with surrogate keys: members are ranked by natural key, NULL last.
WITH wide AS (
  SELECT o.o_orderkey, o.o_orderdate, l.l_linenumber, l.l_quantity, l.l_extendedprice, l.l_discount,
         c.c_custkey, c.c_nationkey, c.c_mktsegment, p.p_partkey, s.s_suppkey
  FROM orders o
  LEFT JOIN lineitem l ON l.l_orderkey = o.o_orderkey
  LEFT JOIN customer c ON c.c_custkey = o.o_custkey
  LEFT JOIN part p ON p.p_partkey = l.l_partkey
  LEFT JOIN supplier s ON s.s_suppkey = l.l_suppkey)
SELECT o_orderkey AS order_key, CAST(o_orderdate AS DATE) AS order_date, CAST(l_linenumber AS INTEGER) AS line_number,
       l_quantity AS quantity, l_extendedprice AS extended_price, l_discount AS discount,
       dense_rank() OVER (ORDER BY c_custkey NULLS LAST) AS id_dim_customer,
       dense_rank() OVER (ORDER BY p_partkey NULLS LAST) AS id_dim_part,
       dense_rank() OVER (ORDER BY s_suppkey NULLS LAST) AS id_dim_supplier,
       dense_rank() OVER (ORDER BY c_nationkey NULLS LAST, c_mktsegment NULLS LAST) AS id_dim_market
FROM wide
