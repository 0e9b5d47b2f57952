WITH days AS {archived_means}
SELECT * FROM {means_of_seven_rows of days}
