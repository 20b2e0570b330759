-- The 10 facility-days with most arriving people and how many origin states they draw from.
WITH g AS (
    SELECT facilityid, startdate AS day, sum(coalesce(numberofpeople, 1)) AS people, count(*) AS reservations,
           count(DISTINCT NULLIF(upper(trim(customerstate)), '')) AS origin_states
    FROM {clean_rows} GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY people DESC, reservations DESC, facilityid, day) AS INTEGER) AS rank,
       facilityid, day, people, reservations, origin_states
FROM g
QUALIFY rank <= 10
