SELECT
    year, is_festive_season, is_weekend,
    count(DISTINCT date_id) AS days, count(DISTINCT order_id) AS orders,
    coalesce(sum(sales), 0)::DECIMAL(22, 2) AS revenue,
    round((revenue / days)::DECIMAL(30, 9), 2)::DOUBLE AS revenue_per_day
FROM dim_date LEFT JOIN delivered ON order_date = date_id
GROUP BY year, is_festive_season, is_weekend
