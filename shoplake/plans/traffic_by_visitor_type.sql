-- Visitor measures of 2024-03-06 (UTC) per new-visitor flag.
WITH {log_records},
{visitor_stats_rows}
SELECT is_new, sum(uv_ct)::BIGINT AS uv_ct, sum(pv_ct)::BIGINT AS pv_ct, sum(sv_ct)::BIGINT AS sv_ct,
    sum(uj_ct)::BIGINT AS uj_ct, sum(dur_sum)::BIGINT AS dur_sum
FROM visitor_stats_rows
WHERE stt >= TIMESTAMP '2024-03-06 00:00:00' AND stt < TIMESTAMP '2024-03-07 00:00:00'
GROUP BY is_new
