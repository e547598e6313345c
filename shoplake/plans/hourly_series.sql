-- 24 hourly rows of 2024-03-06 (UTC) with unique visitors, page views and new visitors; empty hours are 0.
WITH {log_records},
{visitor_stats_rows},
hourly AS (
    SELECT CAST(hour(stt) AS INTEGER) AS hr, sum(uv_ct) AS uv, sum(pv_ct) AS pv,
        sum(CASE WHEN is_new = '1' THEN uv_ct ELSE 0 END) AS new_uv
    FROM visitor_stats_rows
    WHERE stt >= TIMESTAMP '2024-03-06 00:00:00' AND stt < TIMESTAMP '2024-03-07 00:00:00'
    GROUP BY 1
)
SELECT lpad(CAST(h.range AS VARCHAR), 2, '0') AS hr, coalesce(uv, 0)::BIGINT AS uv, coalesce(pv, 0)::BIGINT AS pv,
    coalesce(new_uv, 0)::BIGINT AS new_uv
FROM range(24) AS h LEFT JOIN hourly ON hourly.hr = h.range
