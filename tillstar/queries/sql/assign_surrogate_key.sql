SELECT row_number() OVER (ORDER BY order_item_id) AS item_key, order_item_id FROM kept_items
