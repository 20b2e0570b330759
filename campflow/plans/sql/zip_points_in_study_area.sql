-- Each ZIP point with every study-area row that holds it.
SELECT DISTINCT z.zcta5ce10, a.area_id
FROM {zip_keys} z JOIN {point_areas} a ON a.px = z.zip_x AND a.py = z.zip_y
