WITH daily AS (
    SELECT product_id, loaded_at::DATE AS valid_from, unit_price, cost_price
    FROM products_raw
    QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY row_no DESC) = 1
),
changes AS (
    SELECT * FROM daily
    WINDOW history AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1
        OR unit_price IS DISTINCT FROM lag(unit_price) OVER history
        OR cost_price IS DISTINCT FROM lag(cost_price) OVER history
),
periods AS (
    SELECT *, lead(valid_from) OVER history AS valid_to,
        if(row_number() OVER history = 1, DATE '-infinity', valid_from) AS counts_from
    FROM changes
    WINDOW history AS (PARTITION BY product_id ORDER BY valid_from)
)
SELECT
    p.product_id, valid_from, valid_to, p.unit_price, cost_price,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    coalesce(sum(sales), 0)::DECIMAL(22, 2) AS revenue,
    coalesce(sum(gain), 0)::DECIMAL(22, 2) AS booked_profit,
    coalesce(sum(sales_amount - quantity * cost_price), 0)::DECIMAL(22, 2) AS profit
FROM periods p
LEFT JOIN delivered d ON d.product_id = p.product_id
    AND order_date >= counts_from AND order_date < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
