SELECT
    row_number() OVER (ORDER BY sum(sales) DESC, product_name NULLS LAST, category NULLS LAST)::INT
        AS position,
    product_name AS name, category, sum(sales)::DECIMAL(22, 2) AS revenue,
    sum(pieces)::BIGINT AS units
FROM delivered JOIN dim_products USING (product_id)
GROUP BY product_name, category
QUALIFY position <= 8
