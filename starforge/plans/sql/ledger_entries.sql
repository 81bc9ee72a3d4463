-- Distinct ledger entries with the first time each was recorded.
SELECT stage, file_id, min(recorded_at) AS first_recorded_at FROM load_ledger GROUP BY stage, file_id
