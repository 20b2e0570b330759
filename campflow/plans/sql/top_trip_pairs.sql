-- The 20 most booked ZIP-facility pairs of the clean reservations.
WITH g AS (
    SELECT customerzip, facilityid, count(*) AS reservations, sum(coalesce(numberofpeople, 1)) AS people
    FROM {clean_rows} GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY reservations DESC, people DESC, customerzip, facilityid) AS INTEGER) AS rank,
       customerzip, facilityid, reservations, people
FROM g
QUALIFY rank <= 20
