SELECT * FROM {typed_reservations}
