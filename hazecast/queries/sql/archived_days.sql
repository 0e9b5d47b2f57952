WITH archived AS {archived_means}
SELECT * FROM {with_index of archived}
