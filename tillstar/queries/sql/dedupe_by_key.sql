SELECT * EXCLUDE (loaded_at) FROM kept_items
