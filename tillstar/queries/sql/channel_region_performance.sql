SELECT
    slice, row_number() OVER (PARTITION BY slice ORDER BY sum(sales) DESC, region)::INT AS position,
    region, sum(sales)::DECIMAL(22, 2) AS revenue
FROM slice_delivered
GROUP BY slice, region
