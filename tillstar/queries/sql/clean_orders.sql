SELECT headers.*, channel_id IS NOT NULL AS known_channel
FROM headers LEFT JOIN dim_channel ON channel_name = channel
