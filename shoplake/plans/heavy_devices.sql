-- The 20 devices with the most page records, their active days and share of all page records.
WITH {log_records},
page_rows AS (SELECT mid, day FROM records WHERE kind = 'page'),
per_device AS (SELECT mid, count(*) AS pages, count(DISTINCT day) AS active_days FROM page_rows GROUP BY mid)
SELECT CAST(row_number() OVER (ORDER BY pages DESC, mid) AS INTEGER) AS rank, mid, pages, active_days,
    pages / (SELECT count(*) FROM page_rows) AS share
FROM per_device
ORDER BY pages DESC, mid
LIMIT 20
