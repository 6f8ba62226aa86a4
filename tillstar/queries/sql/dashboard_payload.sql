WITH shown AS (SELECT * FROM slice_delivered WHERE slice = 'All'),
buyers AS (
    SELECT slice, count(DISTINCT order_id) AS n, sum(sales) AS sales, sum(gain) AS gain
    FROM slice_delivered GROUP BY slice, customer_id
),
cells AS (
    SELECT cohort_month, month_index, count(DISTINCT customer_id) AS active
    FROM cohort_lines JOIN dim_customers USING (customer_id) GROUP BY ALL
),
cohorts AS (
    SELECT row_number() OVER (ORDER BY cohort_month) - 1 AS y, cohort_month, active AS size
    FROM cells WHERE month_index = 0 QUALIFY y < 10
),
offsets AS (
    SELECT row_number() OVER (ORDER BY month_index) - 1 AS x, month_index
    FROM cells GROUP BY month_index QUALIFY x < 10
),
-- Every object of the document that holds scalars, under its path. List positions serve as keys.
records (path, record) AS (
    SELECT 'channels/' || slice || '/kpis', json_object(
        'revenue', coalesce(sum(sales), 0), 'profit', coalesce(sum(gain), 0),
        'margin_pct',
        coalesce(round((100 * sum(gain) / nullif(sum(sales), 0))::DECIMAL(30, 9), 2), 0),
        'orders', coalesce(sum(n), 0), 'customers', count(n),
        'aov', coalesce(round((sum(sales) / sum(n))::DECIMAL(30, 9), 2), 0),
        'repeat_rate_pct', coalesce(round(avg(100 * (n > 1)::INT)::DECIMAL(30, 9), 2), 0),
        'return_rate_pct', coalesce((
            SELECT round(avg(if(order_status = 'Returned', 100, 0))::DECIMAL(30, 9), 2)
            FROM slice_lines l WHERE l.slice = slices.slice
        ), 0)
    ) FROM slices LEFT JOIN buyers USING (slice) GROUP BY slice
    UNION ALL
    SELECT
        concat_ws('/', 'channels', slice, 'monthly_trend',
            row_number() OVER (PARTITION BY slice ORDER BY order_month) - 1),
        json_object('month', order_month, 'revenue', sum(sales), 'profit', sum(gain),
            'orders', count(DISTINCT order_id))
    FROM slice_delivered GROUP BY slice, order_month
    UNION ALL
    SELECT
        concat_ws('/', 'channels', slice, 'category_performance',
            row_number() OVER (PARTITION BY slice ORDER BY sum(sales) DESC, category) - 1),
        json_object('category', category, 'revenue', sum(sales), 'profit', sum(gain),
            'margin_pct', round((100 * sum(gain) / nullif(sum(sales), 0))::DECIMAL(30, 9), 2))
    FROM slice_delivered GROUP BY slice, category
    UNION ALL
    SELECT
        concat_ws('/', 'channels', slice, 'top_products', row_number() OVER best_first - 1),
        json_object('name', product_name, 'category', category, 'revenue', sum(sales),
            'units', sum(pieces))
    FROM slice_delivered GROUP BY slice, product_name, category
    WINDOW best_first AS (PARTITION BY slice ORDER BY sum(sales) DESC, product_name, category)
    QUALIFY row_number() OVER best_first <= 8
    UNION ALL
    SELECT
        concat_ws('/', 'channels', slice, 'region_performance',
            row_number() OVER (PARTITION BY slice ORDER BY sum(sales) DESC, region) - 1),
        json_object('region', region, 'revenue', sum(sales))
    FROM slice_delivered GROUP BY slice, region
    UNION ALL
    SELECT
        concat('channel_mix/', row_number() OVER (ORDER BY sum(sales) DESC, channel) - 1),
        json_object('channel', channel, 'revenue', sum(sales), 'share_pct',
            round((100 * sum(sales) / nullif(sum(sum(sales)) OVER (), 0))::DECIMAL(30, 9), 2))
    FROM shown GROUP BY channel
    UNION ALL
    SELECT
        concat('rfm_segments/', row_number() OVER (ORDER BY rfm_segment) - 1),
        json_object('segment', rfm_segment, 'count', count(*),
            'avg_monetary', round((sum(monetary) / count(*))::DECIMAL(30, 9), 2))
    FROM rfm_segments WHERE population = 'registered' GROUP BY rfm_segment
    UNION ALL
    SELECT
        concat('recent_orders/', row_number() OVER latest_first - 1),
        json_object('order_id', order_id, 'city', city, 'category', category,
            'amount', sales_amount, 'channel', channel)
    FROM shown
    WINDOW latest_first AS (ORDER BY order_date DESC, order_item_id)
    QUALIFY row_number() OVER latest_first <= 60
    UNION ALL SELECT 'cohort_retention/cohorts', json_object(y::TEXT, cohort_month) FROM cohorts
    UNION ALL SELECT 'cohort_retention/cohort_sizes', json_object(y::TEXT, size) FROM cohorts
    UNION ALL SELECT 'cohort_retention/months', json_object(x::TEXT, month_index) FROM offsets
    UNION ALL
    SELECT
        concat('cohort_retention/matrix/', y),
        json_object(x::TEXT, round((100 * coalesce(active, 0) / size)::DECIMAL(30, 9), 1))
    FROM (SELECT *, unnest(range(10)) AS x FROM cohorts)
    JOIN offsets USING (x)
    LEFT JOIN cells USING (cohort_month, month_index)
    UNION ALL
    SELECT 'meta',
        json_object('currency', '₹', 'date_range', min(order_date) || ' to ' || max(order_date))
    FROM slice_lines
)
SELECT
    path || '/' || key AS path,
    if(json_type(record -> ('/' || key)) = 'VARCHAR', NULL, record ->> ('/' || key))::DOUBLE
        AS number_value,
    if(json_type(record -> ('/' || key)) = 'VARCHAR', record ->> ('/' || key), NULL) AS text_value
FROM (SELECT *, unnest(json_keys(record)) AS key FROM records)
