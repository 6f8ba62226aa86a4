SELECT
    slice,
    row_number() OVER (
        PARTITION BY slice ORDER BY sum(sales) DESC, product_name NULLS LAST, category NULLS LAST
    )::INT AS position,
    product_name AS name, category, sum(sales)::DECIMAL(22, 2) AS revenue,
    sum(pieces)::BIGINT AS units
FROM slice_delivered
GROUP BY slice, product_name, category
QUALIFY position <= 8
