-- Clean reservations without row numbers: typed, geocoded by exact ZIP key, facility
-- coordinates present, and both points held by one same study-area row.
WITH pa AS (SELECT * FROM {point_areas}),
     zk AS (SELECT * FROM {zip_keys}),
     fp AS (SELECT * FROM {facility_points})
SELECT t.historicalreservationid, t.parentlocation, t.park, t.sitetype, t.usetype, t.inventorytype,
       t.facilityid, t.facilityzip, t.facilitystate, t.customerzip, t.customerstate, t.customercountry,
       t.startdate, t.enddate, t.orderdate, t.nights, t.numberofpeople,
       f.facil_x, f.facil_y, z.zip_x, z.zip_y
FROM {typed_reservations} t
JOIN zk z ON t.customerzip = z.zip_key
JOIN fp f ON f.facilitylongitude = t.facilitylongitude AND f.facilitylatitude = t.facilitylatitude
WHERE EXISTS (
    SELECT 1 FROM pa za JOIN pa fa ON za.area_id = fa.area_id
    WHERE za.px = z.zip_x AND za.py = z.zip_y AND fa.px = f.facil_x AND fa.py = f.facil_y)
