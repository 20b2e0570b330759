-- Facility occupancy over the clean rows, each reservation id once.
WITH c AS (
    SELECT DISTINCT * FROM {clean_rows}
), f AS (
    SELECT facilityid, startdate,
           coalesce(enddate, CAST(startdate + INTERVAL 1 DAY AS DATE)) AS enddate,
           coalesce(numberofpeople, 1) AS people
    FROM c
), days AS (
    SELECT facilityid, people,
           unnest(generate_series(startdate,
                                  greatest(startdate, CAST(enddate - INTERVAL 1 DAY AS DATE)),
                                  INTERVAL 1 DAY)) AS day
    FROM f
)
SELECT CAST(day AS DATE) AS day, facilityid, sum(people) AS people, count(*) AS reservations
FROM days
GROUP BY ALL
