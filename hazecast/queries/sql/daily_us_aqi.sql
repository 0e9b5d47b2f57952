WITH archived AS {archived_means}
SELECT location_id, date, us_aqi, arg_min(pollutant, preference) FILTER (us_aqi - sub_index <= 1e-9) AS main_pollutant
FROM (SELECT *, max(sub_index) OVER (PARTITION BY location_id, date) AS us_aqi FROM {sub_indexes of archived})
GROUP BY ALL
