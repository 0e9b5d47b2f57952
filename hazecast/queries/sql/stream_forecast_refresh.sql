SELECT * EXCLUDE (day_label, origin_date) FROM {three_day_forecast} JOIN {newest_fetches} USING (location_id)
