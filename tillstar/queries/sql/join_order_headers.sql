SELECT order_item_id, headers.*
FROM kept_items JOIN headers USING (order_id)
WHERE order_date IS NOT NULL
