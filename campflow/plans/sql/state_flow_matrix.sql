-- People and reservations by origin state, facility state and month of arrival.
SELECT NULLIF(upper(trim(customerstate)), '') AS origin_state,
       NULLIF(upper(trim(facilitystate)), '') AS facility_state,
       CAST(date_trunc('month', startdate) AS DATE) AS month,
       count(*) AS reservations,
       sum(coalesce(numberofpeople, 1)) AS people
FROM {clean_rows}
GROUP BY ALL
