-- Feed lines that fail: field_count when the count differs from the header's, else bad_value.
SELECT file_path, line_no, line, CASE WHEN count_ok THEN 'bad_value' ELSE 'field_count' END AS reason
FROM @include(feed_parsed_lines) AS p WHERE NOT ok
