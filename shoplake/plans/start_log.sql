-- The start log: start records with the repaired new-visitor flag and typed start fields.
WITH {log_records},
starts AS (
    SELECT r.*, l.line,
        CASE WHEN r.is_new_claim = '1' THEN CASE WHEN f.log_offset IS NULL THEN '0' ELSE '1' END
             ELSE r.is_new_claim END AS is_new
    FROM records r
    JOIN first_lines l USING (log_offset)
    LEFT JOIN first_claims f USING (log_offset)
    WHERE r.kind = 'start'
),
start_fields AS (
    SELECT *, unnest([
        {'name': 'loading_time', 'type': json_type(line, '$.start.loading_time'), 'text': json_extract_string(line, '$.start.loading_time')},
        {'name': 'open_ad_id', 'type': json_type(line, '$.start.open_ad_id'), 'text': json_extract_string(line, '$.start.open_ad_id')},
        {'name': 'open_ad_ms', 'type': json_type(line, '$.start.open_ad_ms'), 'text': json_extract_string(line, '$.start.open_ad_ms')},
        {'name': 'open_ad_skip_ms', 'type': json_type(line, '$.start.open_ad_skip_ms'), 'text': json_extract_string(line, '$.start.open_ad_skip_ms')}
    ]) AS f
    FROM starts
),
start_values AS (
    SELECT log_offset, f.name AS name,
        CASE
            WHEN f.type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(f.text AS BIGINT)
            WHEN f.type = 'VARCHAR' AND regexp_full_match(f.text, '-?[0-9]+') THEN TRY_CAST(f.text AS BIGINT)
        END AS v
    FROM start_fields
)
SELECT s.log_offset, s.mid, s.uid, s.ar, s.ch, s.vc, s.is_new, s.ts,
    json_extract_string(s.line, '$.start.entry') AS entry,
    max(t.v) FILTER (WHERE t.name = 'loading_time') AS loading_time,
    max(t.v) FILTER (WHERE t.name = 'open_ad_id') AS open_ad_id,
    max(t.v) FILTER (WHERE t.name = 'open_ad_ms') AS open_ad_ms,
    max(t.v) FILTER (WHERE t.name = 'open_ad_skip_ms') AS open_ad_skip_ms
FROM starts s JOIN start_values t USING (log_offset)
GROUP BY s.log_offset, s.mid, s.uid, s.ar, s.ch, s.vc, s.is_new, s.ts, s.line
