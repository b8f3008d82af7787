-- Key figures per territory.
WITH src AS (
    SELECT * FROM observations
    WHERE (id_tab = 'POP_T0' AND tab_measure_label = 'Population' AND time_period IN (2016, 2022)) OR (id_tab = 'SAL_G1' AND tab_measure_label = 'Salaire net EQTP mensuel moyen' AND time_period = 2023) OR (id_tab = 'DEN_G1' AND tab_measure_label = 'Nombre de nouvelles unités légales enregistrées' AND time_period = 2025)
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
k AS (
    SELECT geo, geo_object_label,
        max(CASE WHEN id_tab = 'POP_T0' AND time_period = 2022 THEN obs_value END) AS population_2022,
        max(CASE WHEN id_tab = 'POP_T0' AND time_period = 2016 THEN obs_value END) AS population_2016,
        max(CASE WHEN id_tab = 'SAL_G1' THEN obs_value END) AS mean_net_wage_2023,
        max(CASE WHEN id_tab = 'DEN_G1' THEN obs_value END) AS new_legal_units_2025
    FROM cells GROUP BY geo, geo_object_label
)
SELECT geo, geo_object_label, population_2022, population_2016,
    CASE WHEN population_2016 <> 0 THEN round((population_2022 / population_2016 - 1) * 100, 1) END AS growth_pct,
    mean_net_wage_2023, new_legal_units_2025
FROM k
