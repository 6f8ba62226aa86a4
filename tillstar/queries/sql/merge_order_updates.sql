SELECT
    order_item_id, order_id, customer_id, product_id, order_date, channel, payment_method,
    order_status, quantity, unit_price, discount_pct, COLUMNS('_amount$')::DECIMAL(12, 2),
    shipping_cost, updated
FROM priced_items JOIN corrected_headers USING (order_id)
WHERE order_date IS NOT NULL
