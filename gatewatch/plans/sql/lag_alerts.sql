late AS (
  SELECT job, run_id, batch_id, completed_time, total_delay_ms,
         row_number() OVER (PARTITION BY job ORDER BY completed_time, run_id, batch_id) AS late_rank
  FROM batch_progress WHERE total_delay_ms > 10 * batch_seconds * 1000)
SELECT job, run_id, batch_id, completed_time, total_delay_ms, late_rank FROM late WHERE (late_rank - 1) % 500 = 0
