-- Growth in percent of every indicator between 2016 and 2022.
WITH src AS (
    SELECT * FROM observations
    WHERE time_period IN (2016, 2022)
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
g AS (
    SELECT geo, geo_object_label, id_tab, tab_measure_label,
        count(CASE WHEN time_period = 2016 THEN 1 END) AS n0,
        count(CASE WHEN time_period = 2022 THEN 1 END) AS n1,
        max(CASE WHEN time_period = 2016 THEN obs_value END) AS value_y0,
        max(CASE WHEN time_period = 2022 THEN obs_value END) AS value_y1
    FROM cells GROUP BY geo, geo_object_label, id_tab, tab_measure_label
)
SELECT geo, geo_object_label, id_tab, tab_measure_label, value_y0, value_y1,
    CASE WHEN value_y0 <> 0 THEN (value_y1 / value_y0 - 1) * 100 END AS growth_pct
FROM g WHERE n0 > 0 AND n1 > 0
