SELECT
    slice, order_month AS month, sum(sales)::DECIMAL(22, 2) AS revenue,
    sum(gain)::DECIMAL(22, 2) AS profit, count(DISTINCT order_id) AS orders
FROM slice_delivered
GROUP BY slice, order_month
