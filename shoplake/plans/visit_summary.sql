-- One row per visit: an entry page and the device's following pages up to its next entry page.
WITH {log_records},
owned AS (
    SELECT *, last_value(CASE WHEN is_entry THEN log_offset END IGNORE NULLS) OVER (
        PARTITION BY mid ORDER BY ts_ms, log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_id
    FROM pages
)
SELECT visit_id AS entry_log_offset, mid,
    arg_min(ts, (ts_ms, log_offset)) AS visit_start, arg_min(page_id, (ts_ms, log_offset)) AS entry_page,
    count(*) AS pages, sum(coalesce(during_time, 0))::BIGINT AS dur_ms,
    arg_max(page_id, (ts_ms, log_offset)) AS exit_page, arg_max(ts, (ts_ms, log_offset)) AS visit_end
FROM owned
WHERE visit_id IS NOT NULL
GROUP BY visit_id, mid
