-- Distinct facility coordinates projected to metres: spherical Lambert azimuthal
-- equal-area, radius 6370997 m, centre 100 degrees west, 45 degrees north.
WITH c AS (
    SELECT DISTINCT facilitylongitude AS lon, facilitylatitude AS lat
    FROM {typed_reservations}
    WHERE facilitylongitude IS NOT NULL AND facilitylatitude IS NOT NULL
), k AS (
    SELECT lon, lat, radians(lat) AS phi, radians(lon - (-100.0)) AS delta,
           sqrt(2.0 / (1.0 + sin(radians(45.0)) * sin(radians(lat))
                       + cos(radians(45.0)) * cos(radians(lat)) * cos(radians(lon - (-100.0))))) AS k
    FROM c
)
SELECT lon AS facilitylongitude, lat AS facilitylatitude,
       6370997.0 * k * cos(phi) * sin(delta) AS facil_x,
       6370997.0 * k * (cos(radians(45.0)) * sin(phi) - sin(radians(45.0)) * cos(phi) * cos(delta)) AS facil_y
FROM k
