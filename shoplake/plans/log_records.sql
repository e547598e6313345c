-- Shared definition (DuckDB): valid start and page records of the behaviour log, one per distinct
-- line text at its lowest log_offset. Used by the log oracles as {log_records}.
first_lines AS (
    SELECT line, min(log_offset) AS log_offset, arg_min(received_at, log_offset) AS received_at
    FROM log_lines
    GROUP BY line
),
typed AS (
    SELECT log_offset, received_at, line, ok,
        CASE WHEN ok THEN json_type(line) END AS doc_type,
        CASE WHEN ok THEN json_type(line, '$.common.mid') END AS mid_type,
        CASE WHEN ok THEN json_extract_string(line, '$.common.mid') END AS mid,
        CASE WHEN ok THEN json_type(line, '$.ts') END AS ts_type,
        CASE WHEN ok THEN json_extract_string(line, '$.ts') END AS ts_text,
        CASE WHEN ok THEN json_type(line, '$.start') END AS start_type,
        CASE WHEN ok THEN json_extract_string(line, '$.start') END AS start_text,
        CASE WHEN ok THEN json_type(line, '$.page') END AS page_type,
        CASE WHEN ok THEN json_extract_string(line, '$.common.is_new') END AS is_new_claim,
        CASE WHEN ok THEN json_extract_string(line, '$.page.page_id') END AS page_id,
        CASE WHEN ok THEN json_extract_string(line, '$.page.last_page_id') END AS last_page_id,
        CASE WHEN ok THEN json_extract_string(line, '$.common.ar') END AS ar,
        CASE WHEN ok THEN json_extract_string(line, '$.common.ch') END AS ch,
        CASE WHEN ok THEN json_extract_string(line, '$.common.vc') END AS vc,
        CASE WHEN ok THEN json_type(line, '$.page.during_time') END AS during_type,
        CASE WHEN ok THEN json_extract_string(line, '$.page.during_time') END AS during_text,
        CASE WHEN ok THEN json_extract_string(line, '$.common.uid') END AS uid,
        CASE WHEN ok THEN json_extract_string(line, '$.page.item') END AS item,
        CASE WHEN ok THEN json_extract_string(line, '$.page.item_type') END AS item_type
    FROM (SELECT *, json_valid(line) AS ok FROM first_lines)
),
flagged AS (
    SELECT *,
        coalesce(start_type <> 'NULL' AND NOT (start_type = 'VARCHAR' AND start_text = ''), false) AS has_start,
        CASE
            WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts_text AS BIGINT)
            WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT)
        END AS ts_ms
    FROM typed
),
records AS (
    SELECT log_offset, received_at, mid, ts_ms, is_new_claim, page_id, last_page_id, ar, ch, vc, uid, item, item_type,
        CASE
            WHEN during_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(during_text AS BIGINT)
            WHEN during_type = 'VARCHAR' AND regexp_full_match(during_text, '-?[0-9]+') THEN TRY_CAST(during_text AS BIGINT)
        END AS during_time,
        CASE WHEN has_start THEN 'start' ELSE 'page' END AS kind,
        CAST(epoch_ms(ts_ms) AS DATE) AS day,
        epoch_ms(ts_ms) AS ts
    FROM flagged
    WHERE doc_type = 'OBJECT' AND mid_type = 'VARCHAR' AND mid <> '' AND ts_ms IS NOT NULL
        AND (has_start OR page_type = 'OBJECT')
),
first_claims AS (
    SELECT log_offset FROM (
        SELECT log_offset, row_number() OVER (PARTITION BY mid ORDER BY ts_ms, log_offset) AS rn
        FROM records WHERE is_new_claim = '1'
    ) WHERE rn = 1
),
pages AS (
    SELECT r.*,
        CASE WHEN r.is_new_claim = '1' THEN CASE WHEN f.log_offset IS NULL THEN '0' ELSE '1' END
             ELSE r.is_new_claim END AS is_new,
        coalesce(r.last_page_id, '') = '' AS is_entry
    FROM records r LEFT JOIN first_claims f USING (log_offset)
    WHERE r.kind = 'page'
)
