SELECT order_item_id, abs(quantity) AS quantity FROM kept_items
