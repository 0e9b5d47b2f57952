SELECT * EXCLUDE (date, is_late) FROM {paired_readings} WHERE NOT is_late
