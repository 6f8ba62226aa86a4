SELECT
    order_item_id, i.order_id, i.product_id, quantity, unit_price_at_sale,
    h.order_id IS NULL AS missing_order,
    h.order_id IS NOT NULL AND h.order_date IS NULL AS invalid_date,
    i.product_id NOT IN (SELECT product_id FROM products_raw) AS missing_product
FROM kept_items i LEFT JOIN headers h ON h.order_id = i.order_id
WHERE order_item_id NOT IN (SELECT order_item_id FROM fact_sales)
