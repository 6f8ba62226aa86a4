SELECT order_item_id, product_id, cost_price FROM kept_items
LEFT JOIN dim_products USING (product_id)
