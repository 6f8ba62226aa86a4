SELECT
    coalesce(earlier.rfm_segment, 'No Purchases Yet') AS from_segment,
    later.rfm_segment AS to_segment, count(*) AS customers,
    sum(later.monetary - coalesce(earlier.monetary, 0))::DECIMAL(22, 2) AS revenue
FROM (SELECT * FROM rfm_segments WHERE population = 'this year') later
LEFT JOIN (SELECT * FROM rfm_segments WHERE population = 'last year') earlier USING (customer_id)
GROUP BY from_segment, to_segment
