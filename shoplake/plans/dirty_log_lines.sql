-- Distinct log lines that fail a check, with the first failing check.
WITH {log_records}
SELECT log_offset, received_at, line,
    CASE
        WHEN NOT ok OR doc_type <> 'OBJECT' THEN 'malformed'
        WHEN mid_type IS DISTINCT FROM 'VARCHAR' OR coalesce(mid, '') = '' THEN 'no_mid'
        WHEN ts_ms IS NULL THEN 'no_ts'
        ELSE 'no_content'
    END AS reason
FROM flagged
WHERE NOT (coalesce(ok AND doc_type = 'OBJECT' AND mid_type = 'VARCHAR' AND mid <> '' AND ts_ms IS NOT NULL
           AND (has_start OR page_type = 'OBJECT'), false))
