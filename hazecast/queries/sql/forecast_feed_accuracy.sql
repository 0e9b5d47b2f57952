WITH expected AS (
    FROM {forecast_daily_means}
    UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (feed, forecast_id, location_id, date, lead_days, entries))))
), observed AS (
    FROM {daily_means} UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (location_id, date, pairs, us_aqi))))
), errors AS (
    SELECT measure, lead_days, expected.value - observed.value AS miss
    FROM expected JOIN observed USING (location_id, date, measure)
    WHERE lead_days IN (1, 2, 3) AND date < '2026-03-05'
)
SELECT measure, lead_days, count(*) AS n, avg(miss) AS bias, avg(abs(miss)) AS mae, avg(miss ^ 2) AS mse
FROM errors GROUP BY ALL
