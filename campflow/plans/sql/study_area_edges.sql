-- One row per ring edge of every study-area row: area_id, poly, ring (1 = outer), ax, ay, bx, by.
WITH bodies AS (
    SELECT area_id,
           regexp_replace(regexp_replace(trim(geom), '^[A-Za-z]+\s*\(\s*', ''), '\s*\)$', '') AS body
    FROM study_area
), polys AS (
    SELECT area_id,
           unnest(string_split_regex(body, '\)\s*\)\s*,\s*\(\s*\(')) AS poly,
           generate_subscripts(string_split_regex(body, '\)\s*\)\s*,\s*\(\s*\('), 1) AS poly_i
    FROM bodies
), rings AS (
    SELECT area_id, poly_i,
           unnest(regexp_extract_all(poly, '[^()]*[0-9][^()]*')) AS ring,
           generate_subscripts(regexp_extract_all(poly, '[^()]*[0-9][^()]*'), 1) AS ring_i
    FROM polys
), pts AS (
    SELECT area_id, poly_i, ring_i,
           list_transform(string_split(ring, ','),
                          lambda p: CAST(string_split_regex(trim(p), '\s+')[1] AS DOUBLE)) AS xs,
           list_transform(string_split(ring, ','),
                          lambda p: CAST(string_split_regex(trim(p), '\s+')[2] AS DOUBLE)) AS ys
    FROM rings
), idx AS (
    SELECT area_id, poly_i, ring_i, xs, ys, unnest(range(1, len(xs))) AS i FROM pts
)
SELECT area_id, poly_i AS poly, ring_i AS ring,
       xs[i] AS ax, ys[i] AS ay, xs[i + 1] AS bx, ys[i + 1] AS by
FROM idx
