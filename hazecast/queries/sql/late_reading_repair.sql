WITH paired AS (FROM {paired_readings} WHERE date < '2026-03-05'), days AS {means_by_day of paired},
flags AS (
    SELECT location_id, date, bool_or(is_late) AS is_touched, bool_and(is_late) AS is_new FROM paired GROUP BY ALL
)
SELECT f.*, is_new FROM {row_lags of days} f JOIN flags USING (location_id, date)
QUALIFY bool_or(is_touched) OVER (PARTITION BY location_id ORDER BY date ROWS 7 PRECEDING)
