WITH archived AS {archived_means}
SELECT * EXCLUDE (preference) FROM {sub_indexes of archived}
