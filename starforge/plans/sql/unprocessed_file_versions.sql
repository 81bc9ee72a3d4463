-- Database file versions not recorded for the raw-to-silver stage.
SELECT file_id, file_path, modified_at, source_table
FROM @include(file_version_ids) AS v
WHERE feed = 'database'
  AND file_id NOT IN (SELECT file_id FROM load_ledger WHERE stage = 'rawdata_to_silver')
