-- Change of each family type's share between 2016 and 2022.
WITH src AS (
    SELECT * FROM observations
    WHERE id_tab = 'FAM_T3'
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
    SELECT geo, geo_object_label, time_period, obs_value, CASE
            WHEN contains(lower(tab_measure_label), 'père seul') THEN 'Hommes seuls avec enfant(s)'
            WHEN contains(lower(tab_measure_label), 'mère seule') THEN 'Femmes seules avec enfant(s)'
            WHEN contains(lower(tab_measure_label), 'couple sans enfant') THEN 'Couple sans enfant(s)'
            WHEN contains(lower(tab_measure_label), 'couple avec enfant') THEN 'Couple avec enfant(s)'
        END AS category FROM cells
),
sums AS (
    SELECT geo, geo_object_label, time_period, category, coalesce(sum(obs_value), 0) AS total_groupe
    FROM classified WHERE category IS NOT NULL GROUP BY geo, geo_object_label, time_period, category
),
shares AS (
    SELECT *, CASE WHEN sum(total_groupe) OVER t <> 0 THEN 100 * total_groupe / sum(total_groupe) OVER t ELSE 0 END AS part_groupe
    FROM sums WINDOW t AS (PARTITION BY geo, geo_object_label, time_period)
),
g AS (
    SELECT geo, geo_object_label, category,
        max(CASE WHEN time_period = 2016 THEN part_groupe END) AS part_2016,
        max(CASE WHEN time_period = 2022 THEN part_groupe END) AS part_2022
    FROM shares WHERE time_period IN (2016, 2022) GROUP BY geo, geo_object_label, category
)
SELECT *, part_2022 - part_2016 AS change_pp FROM g
