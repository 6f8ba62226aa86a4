SELECT slice, region, count(DISTINCT customer_id) AS customers,
    sum(sales)::DECIMAL(22, 2) AS revenue
FROM slice_delivered
GROUP BY slice, region
