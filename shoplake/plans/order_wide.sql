-- Order lines joined to their header within 5 seconds, with province, user and product attributes
-- from the final dimension state (a missing dimension gives nulls).
WITH {routed_orders},
{order_wide_rows}
SELECT * FROM order_wide_rows
