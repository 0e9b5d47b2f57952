WITH models AS {served_model}, days AS {archived_days},
around_origins AS (SELECT *, date + unnest(range(-3, 7))::INT AS origin_date FROM days)
SELECT s.*, us_aqi FROM {three_steps of around_origins} s LEFT JOIN days USING (location_id, date)
