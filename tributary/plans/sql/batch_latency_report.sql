-- Every batch with data, once per report.
-- Times are returned as UTC wall-clock timestamps.
SELECT DISTINCT query_name, run_id, batch_id, timezone('UTC', started_at) AS started_at, interval_ms, input_rows, duration_ms,
       CASE WHEN duration_ms > 0 THEN input_rows / (duration_ms / 1000.0::DOUBLE) END AS rows_per_second,
       duration_ms <= interval_ms AS fits
FROM stream_progress WHERE input_rows IS NOT NULL AND input_rows <> 0
