-- One id per landed file version: path, underscore, modification second.
SELECT file_path || '_' || strftime(modified_at, '%Y%m%d%H%M%S') AS file_id,
       file_path, modified_at, source_table, feed
FROM (SELECT DISTINCT ON (file_path, modified_at) * FROM landed_files)
