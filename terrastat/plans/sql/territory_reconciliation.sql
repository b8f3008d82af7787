-- Territories with values versus the delivered territory list.
WITH seen AS (SELECT DISTINCT geo, geo_object_label FROM observations),
cat AS (
    SELECT geo, geo_object_label, count(*) AS n_rows, count(DISTINCT trim(geo_label)) AS n_names
    FROM territories GROUP BY geo, geo_object_label
)
SELECT coalesce(s.geo, c.geo) AS geo, coalesce(s.geo_object_label, c.geo_object_label) AS geo_object_label,
    s.geo IS NOT NULL AS in_observations, c.geo IS NOT NULL AS in_catalogue,
    coalesce(c.n_rows, 0) AS n_catalogue_rows, coalesce(c.n_names, 0) AS n_catalogue_names
FROM seen s FULL OUTER JOIN cat c ON s.geo = c.geo AND s.geo_object_label = c.geo_object_label
