-- ZIP points: the key without leading zeros and the WKT point in metres.
SELECT zcta5ce10,
       CAST(CAST(zcta5ce10 AS INTEGER) AS VARCHAR) AS zip_key,
       CAST(regexp_extract(geom, 'POINT\s*\(\s*(\S+)\s+(\S+)\s*\)', 1) AS DOUBLE) AS zip_x,
       CAST(regexp_extract(geom, 'POINT\s*\(\s*(\S+)\s+(\S+)\s*\)', 2) AS DOUBLE) AS zip_y
FROM zip_points
