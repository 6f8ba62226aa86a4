SELECT
    order_id, customer_id, order_date, order_status,
    count(*) AS n_lines, count(DISTINCT product_id) AS n_products, sum(pieces)::BIGINT AS units,
    sum(sales)::DECIMAL(22, 2) AS revenue, sum(gain)::DECIMAL(22, 2) AS profit,
    coalesce(max(l.shipping_cost), 0) AS shipping_cost,
    (revenue + coalesce(max(l.shipping_cost), 0))::DECIMAL(22, 2) AS order_total
FROM lines l
GROUP BY order_id, customer_id, order_date, order_status
