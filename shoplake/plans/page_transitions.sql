-- Page-to-page transitions with the number of distinct devices making them.
WITH {log_records}
SELECT last_page_id, page_id, count(*) AS transitions, count(DISTINCT mid) AS devices
FROM records
WHERE kind = 'page' AND coalesce(last_page_id, '') <> '' AND page_id IS NOT NULL
GROUP BY last_page_id, page_id
