WITH buyers AS (
    SELECT slice, count(DISTINCT order_id) AS n, sum(sales) AS sales, sum(gain) AS gain
    FROM slice_delivered GROUP BY slice, customer_id
)
SELECT
    slice,
    coalesce(sum(sales), 0)::DECIMAL(22, 2) AS revenue,
    coalesce(sum(gain), 0)::DECIMAL(22, 2) AS profit,
    coalesce(round((100 * profit / nullif(revenue, 0))::DECIMAL(30, 9), 2), 0)::DOUBLE
        AS margin_pct,
    coalesce(sum(n), 0)::BIGINT AS orders,
    count(n) AS customers,
    coalesce(round((revenue / sum(n))::DECIMAL(30, 9), 2), 0)::DOUBLE AS aov,
    coalesce(round(avg(100 * (n > 1)::INT)::DECIMAL(30, 9), 2), 0)::DOUBLE AS repeat_rate_pct,
    coalesce((
        SELECT round(avg(if(order_status = 'Returned', 100, 0))::DECIMAL(30, 9), 2)
        FROM slice_lines l WHERE l.slice = slices.slice
    ), 0)::DOUBLE AS return_rate_pct
FROM slices LEFT JOIN buyers USING (slice)
GROUP BY slice
