SELECT
    loaded_at::DATE AS load_date, count(*) AS n_rows,
    count(*) - count(channel_id) AS off_list_channel,
    count(*) - count(*) FILTER (order_status IN ('Delivered', 'Returned', 'Cancelled'))
        AS off_list_status,
    count(*) - count(as_date) AS invalid_date,
    count(*) FILTER (loaded_at::DATE - as_date > 1) AS late_rows,
    max(loaded_at::DATE - as_date)::INT AS max_lag_days
FROM orders_raw
LEFT JOIN texts ON raw = order_date
LEFT JOIN dim_channel ON channel_name = channel
GROUP BY load_date
