-- Population by sex and age in 2016 and 2022 in whole persons (largest remainders), and its change.
WITH src AS (
    SELECT * FROM observations
    WHERE id_tab = 'POP_T3' AND time_period IN (2016, 2022)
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
        CASE WHEN contains(lower(tab_measure_label), 'homme') THEN 'Homme'
             WHEN contains(lower(tab_measure_label), 'femme') THEN 'Femme' ELSE 'Total' END AS sexe,
        CASE
            WHEN contains(lower(tab_measure_label), 'moins de 15 ans') THEN 'Moins de 15 ans'
            WHEN contains(lower(tab_measure_label), '15 à 24 ans') THEN '15-24 ans'
            WHEN contains(lower(tab_measure_label), '25 à 39 ans') THEN '25-39 ans'
            WHEN contains(lower(tab_measure_label), '40 à 54 ans') THEN '40-54 ans'
            WHEN contains(lower(tab_measure_label), '55 à 64 ans') THEN '55-64 ans'
            WHEN contains(lower(tab_measure_label), '65 à 79 ans') THEN '65-79 ans'
            WHEN contains(lower(tab_measure_label), '80 ans') THEN '80 ans et plus'
            ELSE 'Autre'
        END AS tranche_age
    FROM cells
),
exact AS (
    SELECT geo, geo_object_label, time_period, sexe, tranche_age, round(sum(obs_value), 6) AS n
    FROM classified GROUP BY geo, geo_object_label, time_period, sexe, tranche_age
),
ranked AS (
    SELECT *, floor(round(sum(n) OVER t, 6) + 0.5) - sum(floor(n)) OVER t AS missing,
        row_number() OVER (PARTITION BY geo, geo_object_label, time_period
            ORDER BY round(n - floor(n), 6) DESC NULLS LAST, sexe, tranche_age) AS place
    FROM exact WINDOW t AS (PARTITION BY geo, geo_object_label, time_period)
),
persons AS (
    SELECT *, CAST(floor(n) + CASE WHEN place <= missing THEN 1 ELSE 0 END AS BIGINT) AS n_whole FROM ranked
),
censuses AS (
    SELECT geo, geo_object_label, sexe, tranche_age,
        max(CASE WHEN time_period = 2016 THEN n_whole END) AS population_y0,
        max(CASE WHEN time_period = 2022 THEN n_whole END) AS population_y1
    FROM persons GROUP BY geo, geo_object_label, sexe, tranche_age
)
SELECT *, population_y1 - population_y0 AS evolution,
    CAST(1.05 AS DOUBLE) * max(abs(population_y1 - population_y0)) OVER (PARTITION BY geo, geo_object_label) AS axe
FROM censuses
