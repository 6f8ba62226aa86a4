SELECT
    slice,
    row_number() OVER (PARTITION BY slice ORDER BY sum(sales) DESC, category NULLS LAST)::INT
        AS position,
    category, sum(sales)::DECIMAL(22, 2) AS revenue, sum(gain)::DECIMAL(22, 2) AS profit,
    round((100 * profit / nullif(revenue, 0))::DECIMAL(30, 9), 2)::DOUBLE AS margin_pct
FROM slice_delivered
GROUP BY slice, category
