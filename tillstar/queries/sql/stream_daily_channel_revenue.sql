SELECT
    order_date, channel, count(DISTINCT order_id) AS orders,
    sum(sales)::DECIMAL(22, 2) AS revenue, sum(gain)::DECIMAL(22, 2) AS profit
FROM delivered
GROUP BY order_date, channel
