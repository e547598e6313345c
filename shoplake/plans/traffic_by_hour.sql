-- Unique visitors, page views, bounces and new visitors per UTC hour of 2024-03-06.
WITH {log_records},
{visitor_stats_rows}
SELECT CAST(hour(stt) AS INTEGER) AS hr, sum(uv_ct)::BIGINT AS uv_ct, sum(pv_ct)::BIGINT AS pv_ct, sum(uj_ct)::BIGINT AS uj_ct,
    sum(CASE WHEN is_new = '1' THEN uv_ct ELSE 0 END)::BIGINT AS new_uv
FROM visitor_stats_rows
WHERE stt >= TIMESTAMP '2024-03-06 00:00:00' AND stt < TIMESTAMP '2024-03-07 00:00:00'
GROUP BY 1
