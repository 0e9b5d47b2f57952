SELECT * EXCLUDE (row_no, split) FROM {chronological_split} WHERE split = 'holdout'
