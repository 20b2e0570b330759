-- Every distinct ZIP or facility point with each study-area row holding it: even-odd
-- rule per ring, border points inside, a hole's rim held.
WITH pts AS (
    SELECT DISTINCT px, py FROM (
        SELECT zip_x AS px, zip_y AS py FROM {zip_keys}
        UNION ALL
        SELECT facil_x, facil_y FROM {facility_points})
    WHERE px IS NOT NULL AND py IS NOT NULL
), per_ring AS (
    SELECT p.px, p.py, e.area_id, e.poly, e.ring,
           sum(CASE WHEN (e.ay > p.py) <> (e.by > p.py)
                     AND p.px < e.ax + (p.py - e.ay) * (e.bx - e.ax) / (e.by - e.ay)
                    THEN 1 ELSE 0 END) % 2 = 1 AS odd,
           bool_or((e.bx - e.ax) * (p.py - e.ay) - (e.by - e.ay) * (p.px - e.ax) = 0
                   AND p.px BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                   AND p.py BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)) AS on_rim
    FROM pts p JOIN {study_area_edges} e
      ON p.py BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)
    GROUP BY ALL
), per_poly AS (
    SELECT px, py, area_id, poly,
           bool_or(ring = 1 AND (odd OR on_rim)) AS in_outer,
           bool_or(ring > 1 AND odd AND NOT on_rim) AS in_hole
    FROM per_ring GROUP BY ALL
)
SELECT DISTINCT px, py, area_id FROM per_poly WHERE in_outer AND NOT in_hole
