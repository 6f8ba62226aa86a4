SELECT month_start, revenue FROM month_series
