-- Reservation ids with more than one raw row, and whether all copies agree in every column.
SELECT historicalreservationid, count(*) AS copies,
       count(DISTINCT (ordernumber, agency, parentlocation, park, sitetype, usetype, inventorytype,
                       facilityid, facilityzip, facilitystate, facilitylongitude, facilitylatitude,
                       customerzip, customerstate, customercountry, totalpaid, startdate, enddate,
                       orderdate, nights, numberofpeople, equipmentdescription)) = 1 AS identical
FROM reservations
GROUP BY historicalreservationid
HAVING count(*) > 1
