-- Distinct origin ZIP sites of the clean reservations.
SELECT DISTINCT customerzip, zip_x, zip_y FROM {clean_rows}
