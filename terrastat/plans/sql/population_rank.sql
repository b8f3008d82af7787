-- Communes ranked by 2022 population within their département.
WITH src AS (
    SELECT * FROM observations
    WHERE id_tab = 'POP_T0' AND tab_measure_label = 'Population' AND time_period = 2022 AND geo_object_label = 'Commune'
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
c AS (
    SELECT geo, CASE WHEN starts_with(geo, '97') OR starts_with(geo, '98') THEN substr(geo, 1, 3) ELSE substr(geo, 1, 2) END AS dep, obs_value AS population FROM cells WHERE obs_value IS NOT NULL
)
SELECT geo, dep, population,
    CAST(rank() OVER (PARTITION BY dep ORDER BY population DESC) AS INTEGER) AS rank_in_dep,
    count(*) OVER (PARTITION BY dep) AS n_in_dep,
    CASE WHEN sum(population) OVER (PARTITION BY dep) <> 0
         THEN 100 * population / sum(population) OVER (PARTITION BY dep) ELSE 0 END AS share_of_dep
FROM c
