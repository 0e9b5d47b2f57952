WITH chosen AS {newest_fetches}
SELECT * EXCLUDE (origin_date) FROM {filled_inputs of chosen}
