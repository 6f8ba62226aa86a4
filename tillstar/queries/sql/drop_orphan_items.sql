SELECT * EXCLUDE (row_no, loaded_at)
FROM kept_items
WHERE order_item_id IN (SELECT order_item_id FROM fact_sales)
