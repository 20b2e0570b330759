-- Customer ZIP texts that match no ZIP key, classified by how they were typed.
WITH missed AS (
    SELECT customerzip FROM reservations r
    WHERE NOT EXISTS (SELECT 1 FROM {zip_keys} z WHERE z.zip_key = r.customerzip)
)
SELECT CASE WHEN regexp_matches(customerzip, '^\s*$') THEN 'blank'
            WHEN regexp_matches(customerzip, '^\s|\s$') THEN 'padded'
            WHEN regexp_matches(customerzip, '^[0-9]{5}-[0-9]{4}$') THEN 'zip_plus4'
            WHEN regexp_matches(customerzip, '^0[0-9]{4}$') THEN 'leading_zero'
            WHEN regexp_matches(customerzip, '[^0-9]') THEN 'foreign'
            ELSE 'unknown_code' END AS form,
       count(DISTINCT customerzip) AS distinct_values,
       count(*) AS reservations
FROM missed
GROUP BY ALL
