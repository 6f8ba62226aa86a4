SELECT
    round(coalesce(sum(sales), 0))::DECIMAL(22, 0) AS revenue,
    round(coalesce(sum(gain), 0))::DECIMAL(22, 0) AS profit,
    round((100 * sum(gain) / nullif(sum(sales), 0))::DECIMAL(30, 9), 1)::DOUBLE AS margin_pct,
    count(DISTINCT order_id) AS orders,
    round((sum(sales) / count(DISTINCT order_id))::DECIMAL(30, 9), 0)::DOUBLE AS aov,
    (SELECT count(DISTINCT customer_id) FROM customers_raw) AS registered_customers,
    (SELECT round(avg(if(frequency > 1, 100, 0))::DECIMAL(30, 9), 1)::DOUBLE FROM rfm)
        AS repeat_rate_pct,
    (SELECT round(avg(if(order_status = 'Returned', 100, 0))::DECIMAL(30, 9), 1)::DOUBLE FROM lines)
        AS return_rate_pct
FROM delivered
