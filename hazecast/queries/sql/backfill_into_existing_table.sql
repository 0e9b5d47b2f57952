WITH backfilled AS MATERIALIZED {backfill_features}
FROM backfilled UNION ALL FROM {lag_features} ANTI JOIN backfilled USING (location_id, date)
