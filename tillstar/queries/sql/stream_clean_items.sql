SELECT
    order_item_id, order_id, product_id, abs(i.quantity) AS quantity,
    coalesce(i.discount_pct, 0)::DECIMAL(5, 2) AS discount_pct, unit_price_at_sale,
    (i.quantity < 0) IS TRUE OR i.discount_pct IS NULL AS repaired
FROM kept_items i
