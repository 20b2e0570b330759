-- The clean rows once per reservation id (re-sent copies are identical).
SELECT DISTINCT * FROM {clean_rows}
