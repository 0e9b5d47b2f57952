SELECT * FROM {feature_table_load}
