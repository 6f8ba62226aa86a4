-- The relations that the statements in this folder build on, derived from the raw tables.
WITH
kept_customers AS (
    SELECT * FROM customers_raw
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1
),
kept_products AS (
    SELECT * FROM products_raw
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1
),
kept_orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_no) = 1
),
kept_items AS (
    SELECT * FROM order_items_raw
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY row_no) = 1
),
kept_updates AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, row_no DESC) = 1
),
-- Every CSV record that is not skipped, with its fields and the reason to set it aside, if any.
csv_layouts (export_name, header, id_fields, int_field, percent_field, money_fields) AS (
    VALUES
    ('customers', 'customer_id,first_name,last_name,email,gender,birth_year,city,state,region,'
        || 'signup_date', [1], 6, NULL, []),
    ('products', 'product_id,product_name,category,sub_category,brand,unit_price,cost_price,'
        || 'launch_date', [1], NULL, NULL, [6, 7]),
    ('orders', 'order_id,customer_id,order_date,channel,payment_method,order_status,shipping_cost',
        [1, 2], NULL, NULL, [7]),
    ('order_items', 'order_item_id,order_id,product_id,quantity,discount_pct,unit_price_at_sale',
        [1, 2, 3], 4, 5, [6])
),
csv_fields AS (
    SELECT *, list_transform(
        regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda x: nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
    ) AS f
    FROM (SELECT DISTINCT * FROM export_records) LEFT JOIN csv_layouts USING (export_name)
    WHERE csv_text <> '' AND csv_text IS DISTINCT FROM header
),
csv_records AS (
    SELECT row_no, file_name, export_name, csv_text, f, CASE
        WHEN header IS NULL THEN 'unknown_export'
        WHEN NOT regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            OR len(f) <> len(string_split(header, ',')) THEN 'malformed'
        WHEN NOT regexp_full_match(f[int_field], '-?[0-9]+(\.0+)?')
            OR try_cast(f[int_field] AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647
            OR NOT regexp_full_match(f[percent_field], '-?0*[0-9]{1,3}(\.[0-9]{1,2}0*)?')
            OR list_bool_or(list_transform(money_fields,
                lambda i: NOT regexp_full_match(f[i], '-?0*[0-9]{1,10}(\.[0-9]{1,2}0*)?')))
            THEN 'bad_number'
        WHEN list_bool_or(list_transform(id_fields, lambda i: f[i] IS NULL)) THEN 'missing_id'
    END AS reason
    FROM csv_fields
),
-- Every text that is cleaned anywhere, in its stripped, title-cased and date forms.
texts AS (
    SELECT
        raw,
        regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
        coalesce(array_to_string(list_transform(
            regexp_extract_all(stripped, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda run: upper(run[1]) || lower(run[2:])
        ), ''), '') AS titled,
        if(regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND raw >= '0001',
            try_cast(raw AS DATE), NULL) AS as_date
    FROM (
        SELECT unnest([first_name, last_name, gender, signup_date]) AS raw FROM customers_raw
        UNION SELECT unnest([product_name, launch_date]) FROM products_raw
        UNION SELECT unnest([channel, order_date]) FROM orders_raw
        UNION SELECT unnest([channel, order_date]) FROM order_updates
        UNION SELECT unnest(f[3:4]) FROM csv_fields WHERE export_name = 'orders'
    )
    WHERE raw IS NOT NULL
),
dim_customers AS (
    SELECT
        customer_id,
        given.titled || ' ' || family.titled AS full_name,
        nullif(email, '') AS email,
        genders.titled AS gender,
        2026 - birth_year AS age,
        coalesce(city, 'Unknown') AS city,
        coalesce(state, 'Unknown') AS state,
        coalesce(region, 'Unknown') AS region,
        signup.as_date AS signup_date,
        (DATE '2026-06-30' - signup.as_date)::INT AS tenure_days
    FROM kept_customers c
    LEFT JOIN texts given ON given.raw = c.first_name
    LEFT JOIN texts family ON family.raw = c.last_name
    LEFT JOIN texts genders ON genders.raw = c.gender
    LEFT JOIN texts signup ON signup.raw = c.signup_date
),
dim_products AS (
    SELECT p.* EXCLUDE (row_no, loaded_at)
        REPLACE (named.stripped AS product_name, launch.as_date AS launch_date)
    FROM kept_products p
    LEFT JOIN texts named ON named.raw = p.product_name
    LEFT JOIN texts launch ON launch.raw = p.launch_date
),
header_versions AS (
    SELECT h.* REPLACE (dated.as_date AS order_date, channels.titled AS channel)
    FROM (
        SELECT * EXCLUDE (row_no, loaded_at), false AS updated FROM kept_orders
        UNION ALL BY NAME
        SELECT * EXCLUDE (row_no, loaded_at, changed_at), true AS updated FROM kept_updates
    ) h
    LEFT JOIN texts dated ON dated.raw = h.order_date
    LEFT JOIN texts channels ON channels.raw = h.channel
),
headers AS (SELECT * EXCLUDE (updated) FROM header_versions WHERE NOT updated),
corrected_headers AS (
    SELECT * FROM header_versions
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated DESC) = 1
),
priced_items AS (
    SELECT
        i.row_no, order_item_id, order_id, product_id,
        abs(i.quantity) AS quantity,
        unit_price_at_sale AS unit_price,
        coalesce(i.discount_pct, 0)::DECIMAL(5, 2) AS discount_pct,
        round(abs(i.quantity)::DECIMAL(19, 0) * unit_price_at_sale
            * (100 - coalesce(i.discount_pct, 0)) * 0.01, 2)::DECIMAL(24, 2) AS sales_amount,
        (abs(i.quantity) * cost_price)::DECIMAL(24, 2) AS cost_amount,
        (sales_amount - cost_amount)::DECIMAL(24, 2) AS profit_amount
    FROM kept_items i JOIN kept_products USING (product_id)
),
fact_sales AS (
    SELECT
        row_number() OVER (ORDER BY row_no) AS fact_id, order_item_id, order_id, customer_id,
        product_id, order_date, channel, payment_method, order_status, quantity, unit_price,
        discount_pct, COLUMNS('_amount$')::DECIMAL(12, 2), shipping_cost
    FROM priced_items JOIN headers USING (order_id)
    WHERE order_date IS NOT NULL
),
dim_date AS (
    SELECT
        date_id, day(date_id)::INT AS day, dayname(date_id) AS day_name,
        month(date_id)::INT AS month, monthname(date_id) AS month_name,
        quarter(date_id)::INT AS quarter, year(date_id)::INT AS year,
        isodow(date_id) >= 6 AS is_weekend, month(date_id) IN (10, 11) AS is_festive_season
    FROM (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        FROM fact_sales
    ) days (date_id)
),
dim_channel (channel_id, channel_name) AS (
    VALUES (1, 'Website'), (2, 'Mobile App'), (3, 'Marketplace'), (4, 'Social Commerce')
),
-- The fact with null amounts as 0, which is how every sum reads them.
lines AS (
    SELECT *, strftime(order_date, '%Y-%m') AS order_month, coalesce(sales_amount, 0) AS sales,
        coalesce(profit_amount, 0) AS gain, coalesce(quantity, 0) AS pieces
    FROM fact_sales
),
delivered AS (SELECT * FROM lines WHERE order_status = 'Delivered'),
slices AS (SELECT 'All' AS slice UNION ALL SELECT channel_name FROM dim_channel),
-- The lines of registered customers, once for each dashboard slice that they belong to.
slice_lines AS (
    SELECT slice, lines.*, city, region, product_name, category
    FROM lines
    JOIN dim_customers USING (customer_id)
    JOIN dim_products USING (product_id)
    JOIN slices ON slice IN ('All', channel)
),
slice_delivered AS (SELECT * FROM slice_lines WHERE order_status = 'Delivered'),
month_series AS (
    SELECT month_start, strftime(month_start, '%Y-%m') AS month,
        coalesce(sum(sales), 0)::DECIMAL(22, 2) AS revenue
    FROM (
        SELECT unnest(generate_series(
            date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE
        FROM delivered
    ) months (month_start)
    LEFT JOIN delivered ON date_trunc('month', order_date) = month_start
    GROUP BY month_start
),
cohort_lines AS (
    SELECT *, min(order_month) OVER buyer AS cohort_month,
        date_diff('month', min(order_date) OVER buyer, order_date)::INT AS month_index
    FROM delivered
    WINDOW buyer AS (PARTITION BY customer_id)
),
-- Buyers scored by rank quartile within each population that a report ranks.
rfm_populations AS (
    WITH populations (population, as_of, last_day) AS (
        VALUES
        ('all', DATE '2026-06-30', DATE '9999-12-31'),
        ('registered', DATE '2026-06-30', DATE '9999-12-31'),
        ('last year', DATE '2025-06-30', DATE '2025-06-30'),
        ('this year', DATE '2026-06-30', DATE '2026-06-30')
    ),
    measured AS (
        SELECT population, customer_id, min(as_of - order_date)::INT AS recency_days,
            count(DISTINCT order_id) AS frequency, sum(sales)::DECIMAL(22, 2) AS monetary
        FROM delivered JOIN populations ON order_date <= last_day
        WHERE population <> 'registered' OR customer_id IN (SELECT customer_id FROM customers_raw)
        GROUP BY ALL
    )
    SELECT
        *,
        5 - greatest(1, ceil(4 * percent_rank() OVER (peers ORDER BY recency_days,
            customer_id)))::INT
            AS r_score,
        greatest(1, ceil(4 * percent_rank() OVER (peers ORDER BY frequency, customer_id)))::INT
            AS f_score,
        greatest(1, ceil(4 * percent_rank() OVER (peers ORDER BY monetary, customer_id)))::INT
            AS m_score
    FROM measured
    WINDOW peers AS (PARTITION BY population)
),
-- The segments in order of precedence, with the scores that each takes.
segment_rules (precedence, segment, r_scores, f_scores, m_scores) AS (
    VALUES
    (1, 'Champions', [3, 4], [3, 4], [3, 4]),
    (2, 'Loyal Customers', [1, 2, 3, 4], [3, 4], [3, 4]),
    (3, 'New / Promising', [3, 4], [1, 2], [1, 2, 3, 4]),
    (4, 'At Risk', [1, 2], [3, 4], [1, 2, 3, 4]),
    (5, 'Needs Attention', [1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 3, 4])
),
segment_names AS (
    SELECT r_score, f_score, m_score, arg_min(segment, precedence) AS rfm_segment
    FROM segment_rules,
        unnest(r_scores) r (r_score), unnest(f_scores) f (f_score), unnest(m_scores) m (m_score)
    GROUP BY ALL
),
rfm_segments AS (SELECT * FROM rfm_populations NATURAL JOIN segment_names),
rfm AS (SELECT * EXCLUDE (population) FROM rfm_segments WHERE population = 'all')
