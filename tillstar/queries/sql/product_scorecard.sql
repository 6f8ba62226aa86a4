WITH sold AS (
    SELECT product_id, sum(pieces) AS pieces, sum(sales) AS sales, sum(gain) AS gain
    FROM delivered GROUP BY product_id
),
rates AS (
    SELECT product_id, avg(if(order_status = 'Returned', 100, 0)) AS rate FROM lines GROUP BY ALL
)
SELECT
    product_id, category, coalesce(pieces, 0)::BIGINT AS units_sold,
    coalesce(sales, 0)::DECIMAL(22, 2) AS revenue, coalesce(gain, 0)::DECIMAL(22, 2) AS profit,
    round((100 * gain / nullif(sales, 0))::DECIMAL(30, 9), 2)::DOUBLE AS margin_pct,
    round(rate::DECIMAL(30, 9), 2)::DOUBLE AS return_rate_pct,
    row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS category_rank
FROM dim_products LEFT JOIN sold USING (product_id) LEFT JOIN rates USING (product_id)
