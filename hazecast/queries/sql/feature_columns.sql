-- Each row of the input holds the days it lags from as the structs lag1, lag3 and lag7.
SELECT location_id, date, temp, humidity, wind_speed, aqi, co, no2, o3, so2, pm2_5, pm10, nh3, us_aqi,
    lag1.us_aqi AS aqi_lag_1_day, lag3.us_aqi AS aqi_lag_3_day, lag7.us_aqi AS aqi_lag_7_day,
    lag1.temp AS temp_lag_1_day, lag3.temp AS temp_lag_3_day, lag7.temp AS temp_lag_7_day,
    lag1.wind_speed AS wind_lag_1_day, lag3.wind_speed AS wind_lag_3_day, lag7.wind_speed AS wind_lag_7_day,
    lag1.humidity AS humidity_lag_1_day, lag3.humidity AS humidity_lag_3_day, lag7.humidity AS humidity_lag_7_day,
    lag1.so2 AS so2_lag_1_day, lag3.so2 AS so2_lag_3_day, lag7.so2 AS so2_lag_7_day,
    lag1.nh3 AS nh3_lag_1_day, lag3.nh3 AS nh3_lag_3_day, lag7.nh3 AS nh3_lag_7_day,
    lag1.no2 AS no2_lag_1_day, lag3.no2 AS no2_lag_3_day, lag7.no2 AS no2_lag_7_day,
    lag1.co AS co_lag_1_day, lag3.co AS co_lag_3_day, lag7.co AS co_lag_7_day,
    lag1.pm10 AS pm10_lag_1_day, lag3.pm10 AS pm10_lag_3_day, lag7.pm10 AS pm10_lag_7_day,
    lag1.pm2_5 AS pm2_5_lag_1_day, lag3.pm2_5 AS pm2_5_lag_3_day, lag7.pm2_5 AS pm2_5_lag_7_day,
    month(date) AS month
FROM $input
