-- Nearest commune with each health profession in 2024, by comparing all pairs of communes.
WITH src AS (
    SELECT * FROM observations
    WHERE id_tab = 'EQUIP_T2'
),
parsed AS (
    SELECT geo, geo_label, geo_object_label, id_tab, tab_measure, tab_measure_label, time_period,
        obs_value AS obs_raw,
        CASE WHEN regexp_full_match(regexp_replace(trim(obs_value), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(trim(obs_value), '^([^,]*),', '\1.') AS DOUBLE) END AS obs_value,
        release_ts
    FROM src
    WHERE geo IS NOT NULL AND geo_object_label IS NOT NULL AND id_tab IS NOT NULL
      AND tab_measure_label IS NOT NULL AND time_period IS NOT NULL AND release_ts IS NOT NULL
),
cells AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (
        PARTITION BY geo, geo_object_label, id_tab, tab_measure_label, time_period
        ORDER BY release_ts DESC, obs_value DESC NULLS LAST, obs_raw DESC NULLS LAST,
                 geo_label DESC NULLS LAST, tab_measure DESC NULLS LAST) = 1
),
classified AS (
    SELECT geo, geo_object_label, time_period, obs_value,
        CASE
            WHEN tab_measure_label = 'Nombre d''équipements – Infirmier' THEN 'Infirmier'
            WHEN tab_measure_label = 'Nombre d''équipements – Psychologue' THEN 'Psychologue'
            WHEN tab_measure_label = 'Nombre d''équipements – Médecin généraliste' THEN 'Médecin généraliste'
            WHEN tab_measure_label = 'Nombre d''équipements – Chirurgien dentiste' THEN 'Chirurgien dentiste'
            WHEN tab_measure_label = 'Nombre d''équipements – Masseur kinésithérapeute' THEN 'Masseur kinésithérapeute'
            WHEN tab_measure_label = 'Nombre d''équipements – Pharmacie' THEN 'Pharmacie'
        END AS category
    FROM cells
),
sums AS (
    SELECT geo, geo_object_label, time_period, category, coalesce(sum(obs_value), 0) AS total_groupe
    FROM classified
    WHERE category IS NOT NULL
    GROUP BY geo, geo_object_label, time_period, category
),
places AS (
    SELECT * FROM (
        SELECT code_commune AS geo, CASE WHEN regexp_full_match(regexp_replace(trim(latitude_centre), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(trim(latitude_centre), '^([^,]*),', '\1.') AS DOUBLE) END AS lat,
            CASE WHEN regexp_full_match(regexp_replace(trim(longitude_centre), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(trim(longitude_centre), '^([^,]*),', '\1.') AS DOUBLE) END AS lon
        FROM communes)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
),
supply AS (
    SELECT s.category, p.* FROM sums s JOIN places p ON s.geo = p.geo
    WHERE s.geo_object_label = 'Commune' AND s.time_period = 2024 AND s.total_groupe > 0
),
pairs AS (
    SELECT p.geo, s.category, s.geo AS nearest_geo, CASE WHEN p.geo = s.geo THEN 0 ELSE
        2 * 6371 * asin(least(1, sqrt(sin(radians(s.lat - p.lat) / 2) ** 2
            + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - p.lon) / 2) ** 2))) END AS distance_km
    FROM places p CROSS JOIN supply s
)
SELECT geo, category, nearest_geo, CAST(distance_km AS DOUBLE) AS distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY geo, category ORDER BY nearest_geo <> geo, distance_km, nearest_geo) = 1
