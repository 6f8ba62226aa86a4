WITH
-- One row per value. An empty export gives each of its columns one row without a row_no.
cells AS (
    SELECT 'customers' AS export_name, *
    FROM (SELECT COLUMNS(raw.*)::VARCHAR FROM range(1) LEFT JOIN customers_raw raw ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, loaded_at))))
    UNION ALL SELECT 'products', *
    FROM (SELECT COLUMNS(raw.*)::VARCHAR FROM range(1) LEFT JOIN products_raw raw ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, loaded_at))))
    UNION ALL SELECT 'orders', *
    FROM (SELECT COLUMNS(raw.*)::VARCHAR FROM range(1) LEFT JOIN orders_raw raw ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, loaded_at))))
    UNION ALL SELECT 'order_items', *
    FROM (SELECT COLUMNS(raw.*)::VARCHAR FROM range(1) LEFT JOIN order_items_raw raw ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, loaded_at))))
),
typed_cells AS (
    SELECT *, regexp_matches(column_name, 'year|price|cost|quantity|pct') AS is_number,
        if(is_number, NULL, cell) AS words,
        if(is_number, try_cast(cell AS DECIMAL(18, 2)), 0) AS amount
    FROM cells
)
SELECT export_name, column_name, count(row_no) AS n_rows,
    count(row_no) FILTER (cell IS NULL) AS n_null,
    count(*) FILTER (words = '') AS n_empty,
    count(*) FILTER (regexp_matches(words, '^[\t-\r\x85\pZ]|[\t-\r\x85\pZ]$')) AS n_padded,
    max(length(words))::INT AS max_length,
    arg_min(cell, (amount, cell)) AS lowest,
    arg_max(cell, (amount, cell)) AS highest
FROM typed_cells
GROUP BY ALL
