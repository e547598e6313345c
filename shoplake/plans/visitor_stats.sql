-- Page views, visits, time on page, unique visitors and bounces per 10-second window and
-- (vc, ch, ar, is_new), each measure at its own record's time.
WITH {log_records},
{visitor_stats_rows}
SELECT * FROM visitor_stats_rows
