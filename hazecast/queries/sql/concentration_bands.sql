-- The US EPA breakpoints: each pollutant's concentration ranges, and the index ranges of bands 1 to 7.
WITH ranges(pollutant, preference, lows, highs) AS (VALUES
    ('pm2_5', 1, [0, 12.1, 35.5, 55.5, 150.5, 250.5, 350.5], [12, 35.4, 55.4, 150.4, 250.4, 350.4, 500.4]),
    ('pm10', 2, [0, 55, 155, 255, 355, 425, 505], [54, 154, 254, 354, 424, 504, 604]),
    ('o3', 3, [0, 0.055, 0.071, 0.086, 0.106], [0.054, 0.070, 0.085, 0.105, 0.200]),
    ('no2', 4, [0, 54, 101, 361, 650, 1250, 1650], [53, 100, 360, 649, 1249, 1649, 2049]),
    ('so2', 5, [0, 36, 76, 186, 305, 605, 805], [35, 75, 185, 304, 604, 804, 1004]),
    ('co', 6, [0, 4.5, 9.5, 12.5, 15.5, 30.5, 40.5], [4.4, 9.4, 12.4, 15.4, 30.4, 40.4, 50.4])
)
SELECT pollutant, preference, band::INT AS band, lows[band]::DOUBLE AS low, highs[band]::DOUBLE AS high,
    [0, 51, 101, 151, 201, 301, 401][band] AS index_low, [50, 100, 150, 200, 300, 400, 500][band] AS index_high
FROM (SELECT *, generate_subscripts(lows, 1) AS band FROM ranges)
