-- Distinct facility sites of the clean reservations.
SELECT DISTINCT facilityid, facil_x, facil_y FROM {clean_rows}
