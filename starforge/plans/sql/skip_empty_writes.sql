-- Good data rows per feed file; a write happens only when there is one.
SELECT f.file_path, coalesce(g.n, 0) AS data_rows, coalesce(g.n, 0) > 0 AS written
FROM (SELECT DISTINCT file_path FROM product_feed_lines) f
LEFT JOIN (SELECT file_path, count(*) AS n FROM @include(parse_feed_lines) AS p GROUP BY 1) g USING (file_path)
