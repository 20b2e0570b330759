-- Raw reservations with '' as NULL and the typed columns cast; a bad value fails.
SELECT historicalreservationid, parentlocation, park, sitetype, usetype, inventorytype,
       facilityid, facilityzip, facilitystate, customerzip, customerstate, customercountry,
       CAST(NULLIF(startdate, '') AS DATE) AS startdate,
       CAST(NULLIF(enddate, '') AS DATE) AS enddate,
       CAST(NULLIF(orderdate, '') AS TIMESTAMP) AS orderdate,
       nights,
       CAST(NULLIF(numberofpeople, '') AS INTEGER) AS numberofpeople,
       CAST(NULLIF(facilitylongitude, '') AS DOUBLE) AS facilitylongitude,
       CAST(NULLIF(facilitylatitude, '') AS DOUBLE) AS facilitylatitude
FROM reservations
