SELECT
    rfm_segment AS segment, count(*) AS count,
    round((sum(monetary) / count(*))::DECIMAL(30, 9), 2)::DOUBLE AS avg_monetary
FROM rfm_segments
WHERE population = 'registered'
GROUP BY rfm_segment
