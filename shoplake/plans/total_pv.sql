-- Total page views of 2024-03-06 (UTC) and the number of statistics rows behind it.
WITH {log_records},
{visitor_stats_rows}
SELECT coalesce(sum(pv_ct), 0)::BIGINT AS pv_ct, count(*) AS stats_rows
FROM visitor_stats_rows
WHERE stt >= TIMESTAMP '2024-03-06 00:00:00' AND stt < TIMESTAMP '2024-03-07 00:00:00'
