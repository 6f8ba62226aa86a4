SELECT
    payment_method, channel, count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (order_status = 'Returned') AS returned_orders,
    count(DISTINCT order_id) FILTER (order_status = 'Cancelled') AS cancelled_orders,
    sum(if(order_status = 'Delivered', sales, 0))::DECIMAL(22, 2) AS delivered_revenue,
    sum(if(order_status IN ('Returned', 'Cancelled'), sales, 0))::DECIMAL(22, 2) AS lost_revenue,
    round((100 * (returned_orders + cancelled_orders) / orders)::DECIMAL(30, 9), 2)::DOUBLE
        AS lost_order_pct
FROM lines
GROUP BY payment_method, channel
