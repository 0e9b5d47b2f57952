SELECT location_id, pollutant, count(*) FILTER (concentration IS NULL) AS missing_days, count(band) AS in_band_days,
    count(*) FILTER (band IS NULL AND concentration < 0) AS negative_days,
    count(*) FILTER (band IS NULL AND concentration > top) AS above_days,
    count(*) - missing_days - in_band_days - negative_days - above_days AS gap_days,
    count(*) FILTER (pollutant = main_pollutant) AS leading_days
FROM {pollutant_sub_indexes} JOIN {daily_us_aqi} USING (location_id, date)
JOIN (SELECT pollutant, max(high) AS top FROM {concentration_bands} GROUP BY ALL) USING (pollutant)
GROUP BY location_id, pollutant
