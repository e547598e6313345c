-- Shared definition (DuckDB): visitor statistics rows per 10-second window and (vc, ch, ar, is_new).
-- Used as {visitor_stats_rows}.
uniques AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mid, day ORDER BY ts_ms, log_offset) AS rn FROM pages WHERE is_entry
    ) WHERE rn = 1
),
ordered AS (
    SELECT *, lead(ts_ms) OVER w AS next_ts, lead(is_entry) OVER w AS next_is_entry
    FROM pages WINDOW w AS (PARTITION BY mid ORDER BY ts_ms, log_offset)
),
measures AS (
    SELECT ts_ms, vc, ch, ar, is_new, 0 AS uv, 1 AS pv, CASE WHEN is_entry THEN 1 ELSE 0 END AS sv, 0 AS uj,
        coalesce(during_time, 0) AS dur FROM pages
    UNION ALL
    SELECT ts_ms, vc, ch, ar, is_new, 1, 0, 0, 0, 0 FROM uniques
    UNION ALL
    SELECT ts_ms, vc, ch, ar, is_new, 0, 0, 0, 1, 0 FROM ordered
    WHERE is_entry AND (next_ts IS NULL OR next_ts - ts_ms >= 10000 OR next_is_entry)
),
visitor_stats_rows AS (
    SELECT epoch_ms(CAST(floor(ts_ms / 10000) * 10000 AS BIGINT)) AS stt,
    epoch_ms(CAST(floor(ts_ms / 10000) * 10000 AS BIGINT) + 10000) AS edt,
    vc, ch, ar, is_new, sum(uv)::BIGINT AS uv_ct, sum(pv)::BIGINT AS pv_ct, sum(sv)::BIGINT AS sv_ct,
    sum(uj)::BIGINT AS uj_ct, sum(dur)::BIGINT AS dur_sum, epoch_ms(min(ts_ms)) AS ts
FROM measures
GROUP BY ALL
)
