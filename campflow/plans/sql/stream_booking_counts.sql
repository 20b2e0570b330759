-- Bookings and people per booking day and facility, each reservation id once,
-- rows without an order date skipped; a missing party size counts as one.
WITH once AS (SELECT DISTINCT * FROM reservations)
SELECT CAST(CAST(orderdate AS TIMESTAMP) AS DATE) AS day, facilityid,
       count(*) AS bookings,
       sum(coalesce(CAST(NULLIF(numberofpeople, '') AS INTEGER), 1)) AS people
FROM once
WHERE orderdate <> ''
GROUP BY ALL
