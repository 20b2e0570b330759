-- Raw rows counted by the first cleaning rule they fail, or 'kept'.
WITH pa AS (SELECT * FROM {point_areas}),
     zk AS (SELECT * FROM {zip_keys}),
     fp AS (SELECT * FROM {facility_points}),
     j AS (
    SELECT t.facilitylongitude, t.facilitylatitude, z.zip_key, z.zip_x, z.zip_y, f.facil_x, f.facil_y
    FROM {typed_reservations} t
    LEFT JOIN zk z ON t.customerzip = z.zip_key
    LEFT JOIN fp f ON f.facilitylongitude = t.facilitylongitude AND f.facilitylatitude = t.facilitylatitude
)
SELECT CASE WHEN zip_key IS NULL THEN 'no_zip_match'
            WHEN facilitylongitude IS NULL OR facilitylatitude IS NULL THEN 'no_facility_coordinates'
            WHEN NOT EXISTS (SELECT 1 FROM pa WHERE pa.px = j.facil_x AND pa.py = j.facil_y)
                THEN 'facility_outside'
            WHEN NOT EXISTS (SELECT 1 FROM pa za JOIN pa fa ON za.area_id = fa.area_id
                             WHERE za.px = j.zip_x AND za.py = j.zip_y
                               AND fa.px = j.facil_x AND fa.py = j.facil_y) THEN 'zip_outside'
            ELSE 'kept' END AS reason,
       count(*) AS reservations
FROM j
GROUP BY ALL
