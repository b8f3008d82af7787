-- Main residences by rooms, five levels (exact labels).
WITH src AS (
    SELECT * FROM observations
    WHERE id_tab = 'LOG_T3'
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
            WHEN tab_measure_label = 'Logements – Résidences principales x 1 pièce' THEN '1 pièce'
            WHEN tab_measure_label = 'Logements – Résidences principales x 2 pièces' THEN '2 pièces'
            WHEN tab_measure_label = 'Logements – Résidences principales x 3 pièces' THEN '3 pièces'
            WHEN tab_measure_label = 'Logements – Résidences principales x 4 pièces' THEN '4 pièces'
            WHEN tab_measure_label = 'Logements – Résidences principales x 5 pièces ou plus' THEN '5 pièces ou plus'
        END AS category
    FROM cells
),
sums AS (
    SELECT geo, geo_object_label, time_period, category, coalesce(sum(obs_value), 0) AS total_groupe
    FROM classified
    WHERE category IS NOT NULL
    GROUP BY geo, geo_object_label, time_period, category
)
SELECT geo, geo_object_label, time_period, category,
    CASE category WHEN '1 pièce' THEN 1 WHEN '2 pièces' THEN 2 WHEN '3 pièces' THEN 3 WHEN '4 pièces' THEN 4 WHEN '5 pièces ou plus' THEN 5 END AS ord,
    total_groupe,
    sum(total_groupe) OVER t AS total,
    CASE WHEN sum(total_groupe) OVER t <> 0
         THEN 100 * total_groupe / sum(total_groupe) OVER t ELSE 0 END AS part_groupe
FROM sums
WINDOW t AS (PARTITION BY geo, geo_object_label, time_period)
