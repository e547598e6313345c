-- Bounce rate, seconds per visit and pages per visit of 2024-03-06 (UTC) per new-visitor flag,
-- rounded half-up with integer arithmetic (seconds: to whole ms first, then to tenths of a second).
WITH {log_records},
{visitor_stats_rows},
sums AS (
    SELECT is_new, sum(uj_ct) AS uj, sum(sv_ct) AS sv, sum(pv_ct) AS pv, sum(dur_sum) AS dur
    FROM visitor_stats_rows
    WHERE stt >= TIMESTAMP '2024-03-06 00:00:00' AND stt < TIMESTAMP '2024-03-07 00:00:00'
    GROUP BY is_new
)
SELECT is_new,
    CAST(CASE WHEN sv = 0 THEN 0 ELSE ((uj * 20000 + sv) // (2 * sv)) / 100 END AS DECIMAL(10, 2)) AS bounce_rate,
    CAST(CASE WHEN sv = 0 THEN 0 ELSE ((((2 * dur + sv) // (2 * sv)) * 2 + 100) // 200) / 10 END AS DECIMAL(10, 1)) AS seconds_per_visit,
    CAST(CASE WHEN sv = 0 THEN 0 ELSE ((pv * 200 + sv) // (2 * sv)) / 100 END AS DECIMAL(10, 2)) AS pages_per_visit
FROM sums
