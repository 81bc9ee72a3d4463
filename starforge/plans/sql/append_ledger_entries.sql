-- Previous ledger entries plus every unprocessed version for raw-to-silver.
SELECT DISTINCT stage, file_id FROM load_ledger
UNION
SELECT 'rawdata_to_silver', file_id FROM @include(unprocessed_file_versions) AS u
