-- Per UTC day: search result pages and those whose device's next page is a product detail within 30 minutes.
WITH {log_records},
ordered AS (
    SELECT *, lead(ts_ms) OVER w AS next_ts, lead(page_id) OVER w AS next_page
    FROM pages WINDOW w AS (PARTITION BY mid ORDER BY ts_ms, log_offset)
)
SELECT day, count(*) AS searches,
    count(*) FILTER (WHERE next_page = 'good_detail' AND next_ts - ts_ms <= 1800000) AS converted,
    count(*) FILTER (WHERE next_page = 'good_detail' AND next_ts - ts_ms <= 1800000) / count(*) AS rate
FROM ordered
WHERE last_page_id = 'search' AND item IS NOT NULL
GROUP BY day
