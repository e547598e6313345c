-- Buyers, buyers with two or more distinct orders, and their share.
WITH {routed_orders},
per_user AS (SELECT user_id, count(DISTINCT id) AS n FROM orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT count(*) AS buyers, coalesce(sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0)::BIGINT AS repeat_buyers,
    CASE WHEN count(*) > 0 THEN coalesce(sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0) / count(*) END AS rate
FROM per_user
