WITH chosen AS (SELECT * FROM lines),
buyers AS (
    SELECT count(DISTINCT order_id) AS n, sum(sales) AS sales, sum(gain) AS gain
    FROM chosen WHERE order_status = 'Delivered' GROUP BY customer_id
)
SELECT
    coalesce(sum(sales), 0)::DECIMAL(22, 2) AS revenue,
    coalesce(sum(gain), 0)::DECIMAL(22, 2) AS profit,
    coalesce(round((100 * profit / nullif(revenue, 0))::DECIMAL(30, 9), 2)::DOUBLE, 0)
        AS margin_pct,
    coalesce(sum(n), 0)::BIGINT AS orders,
    count(*) AS customers,
    coalesce(round((revenue / sum(n))::DECIMAL(30, 9), 2)::DOUBLE, 0) AS aov,
    coalesce(round(avg(if(n > 1, 100, 0))::DECIMAL(30, 9), 2)::DOUBLE, 0) AS repeat_rate_pct,
    coalesce((
        SELECT round(avg(if(order_status = 'Returned', 100, 0))::DECIMAL(30, 9), 2)::DOUBLE
        FROM chosen
    ), 0) AS return_rate_pct
FROM buyers
