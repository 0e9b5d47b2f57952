SELECT * FROM {archived_days}
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (location_id, date))))
