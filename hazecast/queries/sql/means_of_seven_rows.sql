SELECT location_id, date, avg(pm2_5) OVER w AS pm2_5_7_day_avg, avg(temp) OVER w AS temp_7_day_avg
FROM $input
WINDOW w AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
