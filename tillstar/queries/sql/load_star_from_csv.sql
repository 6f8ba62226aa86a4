WITH kept AS (
    SELECT * FROM csv_records WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY export_name, f[1] ORDER BY row_no) = 1
)
SELECT
    row_number() OVER (ORDER BY i.row_no) AS fact_id,
    i.f[1] AS order_item_id, i.f[2] AS order_id, o.f[2] AS customer_id, i.f[3] AS product_id,
    dated.as_date AS order_date, channels.titled AS channel,
    o.f[5] AS payment_method, o.f[6] AS order_status,
    abs(i.f[4]::DOUBLE)::INT AS quantity,
    i.f[6]::DECIMAL(12, 2) AS unit_price,
    coalesce(i.f[5], '0')::DECIMAL(5, 2) AS discount_pct,
    round(quantity::DECIMAL(19, 0) * unit_price * (100 - discount_pct) * 0.01, 2)::DECIMAL(12, 2)
        AS sales_amount,
    (quantity * p.f[7]::DECIMAL(12, 2))::DECIMAL(12, 2) AS cost_amount,
    (sales_amount - cost_amount)::DECIMAL(12, 2) AS profit_amount,
    o.f[7]::DECIMAL(12, 2) AS shipping_cost
FROM kept i
JOIN kept o ON o.export_name = 'orders' AND o.f[1] = i.f[2]
JOIN kept p ON p.export_name = 'products' AND p.f[1] = i.f[3]
JOIN texts dated ON dated.raw = o.f[3] AND dated.as_date IS NOT NULL
LEFT JOIN texts channels ON channels.raw = o.f[4]
WHERE i.export_name = 'order_items'
