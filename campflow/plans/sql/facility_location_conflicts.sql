-- Facilities listed at two or more distinct (longitude, latitude) locations.
SELECT facilityid,
       count(DISTINCT (CAST(facilitylongitude AS DOUBLE), CAST(facilitylatitude AS DOUBLE))) AS locations,
       count(*) AS reservations
FROM reservations
WHERE facilitylongitude <> '' AND facilitylatitude <> ''
GROUP BY facilityid
HAVING count(DISTINCT (CAST(facilitylongitude AS DOUBLE), CAST(facilitylatitude AS DOUBLE))) >= 2
