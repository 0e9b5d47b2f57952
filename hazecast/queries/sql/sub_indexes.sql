SELECT location_id, date, c.pollutant, concentration, band, preference,
    (index_high - index_low) / (high - low) * (
        CASE WHEN abs(concentration - low) <= 1e-9 THEN low
             WHEN abs(concentration - high) <= 1e-9 THEN high
             ELSE concentration END - low
    ) + index_low AS sub_index
FROM (FROM $input UNPIVOT INCLUDE NULLS (concentration FOR pollutant IN (pm2_5, pm10, o3, no2, so2, co))) c
LEFT JOIN {concentration_bands} b ON b.pollutant = c.pollutant AND concentration BETWEEN low - 1e-9 AND high + 1e-9
