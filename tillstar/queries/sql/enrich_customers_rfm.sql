SELECT
    c.*,
    coalesce(recency_days, 0) AS recency_days,
    coalesce(frequency, 0) AS frequency,
    coalesce(monetary, 0) AS monetary,
    coalesce(rfm_segment, 'No Purchases Yet') AS rfm_segment
FROM dim_customers c LEFT JOIN rfm USING (customer_id)
