-- Facility points in metres for every raw row; NULL unless both coordinates are present.
SELECT r.historicalreservationid, r.facilityid, f.facil_x, f.facil_y
FROM reservations r
LEFT JOIN {facility_points} f
  ON f.facilitylongitude = CAST(NULLIF(r.facilitylongitude, '') AS DOUBLE)
 AND f.facilitylatitude = CAST(NULLIF(r.facilitylatitude, '') AS DOUBLE)
