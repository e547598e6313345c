-- First commit time (and its smallest seq) at which each order had each status.
WITH images AS (
    SELECT DISTINCT seq, commit_time, after
    FROM db_changes
    WHERE split_part(topic, '.', 3) = 'order_info' AND lower(op) IN ('create', 'read', 'update')
),
statuses AS (
    SELECT CAST(json_extract(after, '$.id') AS BIGINT) AS order_id,
        json_extract_string(after, '$.order_status') AS order_status, commit_time, seq
    FROM images
)
SELECT order_id, order_status, commit_time AS first_at, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_status ORDER BY commit_time, seq) AS rn
    FROM statuses WHERE order_status IS NOT NULL
)
WHERE rn = 1
