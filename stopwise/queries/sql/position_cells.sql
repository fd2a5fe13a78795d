-- The mesh and the 100 m cell of every position on the grid. Edges are measured on the WGS84 ellipsoid.
WITH positions AS (
    SELECT lon, lat FROM clean_pings UNION SELECT lng, lat FROM bus_stops
), meshes AS (
    SELECT *, floor(lon * 8)::INT AS strip, floor(lat * 12)::INT AS band
    FROM positions
    WHERE lon >= 60 AND lon < 160 AND lat >= 0 AND lat < 90
), boxes AS (
    SELECT *, 6378137 AS radius, 0.0066943799901413165e0 AS e2, radians(band / 12) AS south,
        radius * cos(south) / sqrt(1 - e2 * sin(south) ^ 2) * radians(1 / 8) AS parallel_m,
        parallel_m * (1 - (radians(1 / 8) * sin(south)) ^ 2 / 24) AS width_m,
        radius * (1 - e2) / (1 - e2 * sin(south + radians(1 / 24)) ^ 2) ^ 1.5 * radians(1 / 12) AS height_m
    FROM meshes
)
SELECT lon, lat, band // 8 * 10000 + (strip // 8 - 60) * 100 + band % 8 * 10 + strip % 8 AS mesh,
    concat_ws('_', mesh,
        floor((lon * 8 - strip) * greatest(floor(width_m / 100), 1))::INT,
        floor((lat * 12 - band) * floor(height_m / 100))::INT) AS cell
FROM boxes
