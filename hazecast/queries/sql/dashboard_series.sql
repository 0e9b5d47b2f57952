SELECT location_id, date, 'observed' AS kind, us_aqi FROM {live_history}
UNION ALL
SELECT location_id, date, 'estimated', us_aqi FROM {today_estimate}
UNION ALL
SELECT location_id, date, 'forecast', predicted_aqi FROM {three_day_forecast}
