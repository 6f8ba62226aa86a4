SELECT order_id, k.order_date AS exported, h.order_date
FROM kept_orders k JOIN headers h USING (order_id)
