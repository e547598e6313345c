-- Per UTC day, devices with any page and with a detail, cart, checkout and payment page.
WITH {log_records}
SELECT day,
    count(DISTINCT mid) AS visitors,
    count(DISTINCT mid) FILTER (WHERE page_id = 'good_detail') AS detail_visitors,
    count(DISTINCT mid) FILTER (WHERE page_id = 'cart') AS cart_visitors,
    count(DISTINCT mid) FILTER (WHERE page_id = 'trade') AS trade_visitors,
    count(DISTINCT mid) FILTER (WHERE page_id = 'payment') AS payment_visitors
FROM records
WHERE kind = 'page'
GROUP BY day
