-- Per UTC day: devices claiming to be new, devices first seen that day, and devices in both sets.
WITH {log_records},
per_day AS (SELECT mid, day, max(CASE WHEN is_new_claim = '1' THEN 1 ELSE 0 END) AS claimed FROM records GROUP BY mid, day),
firsts AS (SELECT mid, min(day) AS first_day FROM records GROUP BY mid)
SELECT day, sum(claimed)::BIGINT AS claimed, sum(CASE WHEN day = first_day THEN 1 ELSE 0 END)::BIGINT AS first_seen,
    sum(CASE WHEN day = first_day THEN claimed ELSE 0 END)::BIGINT AS both
FROM per_day JOIN firsts USING (mid)
GROUP BY day
