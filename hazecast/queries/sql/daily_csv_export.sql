SELECT * EXCLUDE (pairs, us_aqi) FROM {daily_means}
