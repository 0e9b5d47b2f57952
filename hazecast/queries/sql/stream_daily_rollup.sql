WITH punctual AS (FROM {paired_readings} WHERE NOT is_late AND date < '2026-03-05')
SELECT * FROM {means_by_day of punctual}
