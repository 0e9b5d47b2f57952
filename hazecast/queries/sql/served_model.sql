SELECT * FROM model_versions WHERE name = 'daily_index' ORDER BY version DESC LIMIT 1
