-- Main residences by completion period, six periods (exact labels).
WITH src AS (
    SELECT * FROM observations
    WHERE id_tab = 'LOG_T5'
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
            WHEN tab_measure_label = 'Logements – Résidences principales x Avant 1919' THEN 'Avant 1919'
            WHEN tab_measure_label = 'Logements – Résidences principales x De 1919 à 1945' THEN 'De 1919 à 1945'
            WHEN tab_measure_label = 'Logements – Résidences principales x De 1946 à 1970' THEN 'De 1946 à 1970'
            WHEN tab_measure_label = 'Logements – Résidences principales x De 1971 à 1990' THEN 'De 1971 à 1990'
            WHEN tab_measure_label = 'Logements – Résidences principales x De 1991 à 2005' THEN 'De 1991 à 2005'
            WHEN tab_measure_label = 'Logements – Résidences principales x De 2006 à AAAA' THEN 'De 2006 à 2020'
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
    CASE category WHEN 'Avant 1919' THEN 1 WHEN 'De 1919 à 1945' THEN 2 WHEN 'De 1946 à 1970' THEN 3 WHEN 'De 1971 à 1990' THEN 4 WHEN 'De 1991 à 2005' THEN 5 WHEN 'De 2006 à 2020' THEN 6 END AS ord,
    total_groupe,
    sum(total_groupe) OVER t AS total,
    CASE WHEN sum(total_groupe) OVER t <> 0
         THEN 100 * total_groupe / sum(total_groupe) OVER t ELSE 0 END AS part_groupe
FROM sums
WINDOW t AS (PARTITION BY geo, geo_object_label, time_period)
