-- Distinct ZIP-facility pairs of the clean reservations with their row counts.
SELECT customerzip || '_' || facilityid AS trip_id_detail, customerzip, facilityid,
       count(*) AS reservations
FROM {clean_rows}
GROUP BY customerzip, facilityid
