WITH days AS {archived_means}
SELECT * FROM {interpolated_particles of days}
