-- Commune codes in the data, the coordinates file and the outlines.
WITH obs AS (SELECT DISTINCT geo AS code FROM observations WHERE geo_object_label = 'Commune'),
com AS (
    SELECT code_commune AS code,
        (CASE WHEN regexp_full_match(regexp_replace(trim(latitude_centre), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(trim(latitude_centre), '^([^,]*),', '\1.') AS DOUBLE) END) IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(trim(longitude_centre), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(trim(longitude_centre), '^([^,]*),', '\1.') AS DOUBLE) END) IS NOT NULL AS has_coordinates
    FROM communes
),
bnd AS (SELECT code FROM boundaries WHERE layer = 'communes'),
codes AS (SELECT code FROM obs UNION SELECT code FROM com UNION SELECT code FROM bnd)
SELECT k.code,
    k.code IN (SELECT code FROM obs) AS in_observations,
    k.code IN (SELECT code FROM com) AS in_communes,
    k.code IN (SELECT code FROM bnd) AS in_boundaries,
    coalesce((SELECT bool_or(has_coordinates) FROM com WHERE com.code = k.code), false) AS has_coordinates
FROM codes k
