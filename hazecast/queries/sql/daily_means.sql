WITH paired AS {paired_readings}
SELECT * FROM {means_by_day of paired}
