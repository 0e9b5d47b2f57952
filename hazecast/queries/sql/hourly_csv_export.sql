SELECT * EXCLUDE (date, is_late), make_timestamp(dt * 1000000) AS datetime FROM {paired_readings}
