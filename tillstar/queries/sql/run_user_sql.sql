SELECT
    product_id, product_name, region, year(order_date)::INT AS year, channel_id,
    count(DISTINCT order_id) AS orders, sum(pieces)::BIGINT AS units_sold,
    sum(sales)::DECIMAL(22, 2) AS revenue
FROM slice_delivered JOIN dim_channel ON channel_name = slice
GROUP BY ALL
