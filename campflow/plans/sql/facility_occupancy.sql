-- People and reservations at each facility on each day of a stay; a missing end date is
-- the start date plus one day, a missing party size is 1.
WITH c AS (
    SELECT facilityid, startdate,
           coalesce(enddate, CAST(startdate + INTERVAL 1 DAY AS DATE)) AS enddate,
           coalesce(numberofpeople, 1) AS people
    FROM {clean_rows}
), days AS (
    SELECT facilityid, people,
           unnest(generate_series(startdate,
                                  greatest(startdate, CAST(enddate - INTERVAL 1 DAY AS DATE)),
                                  INTERVAL 1 DAY)) AS day
    FROM c
)
SELECT CAST(day AS DATE) AS day, facilityid, sum(people) AS people, count(*) AS reservations
FROM days
GROUP BY ALL
