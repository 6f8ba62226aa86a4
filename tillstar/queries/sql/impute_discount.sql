SELECT order_item_id, coalesce(discount_pct, 0)::DECIMAL(5, 2) AS discount_pct FROM kept_items
