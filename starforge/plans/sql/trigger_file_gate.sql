-- New order or order-line file versions, and whether a run must start.
SELECT count(*) AS new_trigger_versions, count(*) > 0 AS run
FROM @include(unprocessed_file_versions) AS u
WHERE file_path LIKE '%orders%' OR file_path LIKE '%order_details%'
