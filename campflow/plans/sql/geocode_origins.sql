-- Raw reservations whose customer ZIP text equals a ZIP key exactly.
SELECT r.historicalreservationid, r.customerzip, z.zip_x, z.zip_y
FROM reservations r JOIN {zip_keys} z ON r.customerzip = z.zip_key
