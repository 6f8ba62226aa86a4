SELECT
    year, region, channel,
    grouping(year) = 1 AS all_years, grouping(region) = 1 AS all_regions,
    grouping(channel) = 1 AS all_channels,
    sum(sales)::DECIMAL(22, 2) AS revenue, sum(gain)::DECIMAL(22, 2) AS profit,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM delivered JOIN dim_customers USING (customer_id) JOIN dim_date ON date_id = order_date
GROUP BY CUBE (year, region, channel)
HAVING count(*) > 0
