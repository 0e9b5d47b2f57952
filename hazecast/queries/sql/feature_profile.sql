WITH sides AS (
    SELECT feature, split, avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), 0) AS std,
        CASE WHEN min(value) < max(value) AND min(us_aqi) < max(us_aqi) THEN corr(value, us_aqi) END AS correlation
    FROM {chronological_split}
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (location_id, date, us_aqi, row_no, split))))
    GROUP BY ALL
)
SELECT feature, t.mean AS train_mean, t.std AS train_std, h.mean AS holdout_mean, h.std AS holdout_std,
    (h.mean - t.mean) / nullif(t.std, 0) AS mean_shift, t.correlation AS label_correlation
FROM (FROM sides WHERE split = 'train') t FULL JOIN (FROM sides WHERE split = 'holdout') h USING (feature)
