-- Map lines of the nine road classes of the network, compared exactly.
SELECT ogc_fid, osm_id, highway
FROM osm_lines
WHERE highway IN ('motorway', 'motorway_link', 'primary', 'primary_link', 'secondary',
                  'secondary_link', 'tertiary', 'tertiary_link', 'trunk')
