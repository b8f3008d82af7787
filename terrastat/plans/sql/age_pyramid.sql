-- Age pyramid 2022: population by sex and age band, share within sex, signed share.
WITH src AS (
    SELECT * FROM observations
    WHERE tab_measure_label LIKE 'Population%' AND time_period = 2022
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
             WHEN contains(lower(tab_measure_label), 'femme') THEN 'Femme' END AS sexe,
        CASE
            WHEN contains(lower(tab_measure_label), 'moins de 15 ans') THEN 'Moins de 15 ans'
            WHEN contains(lower(tab_measure_label), '15 à 24 ans') THEN '15-24 ans'
            WHEN contains(lower(tab_measure_label), '25 à 39 ans') THEN '25-39 ans'
            WHEN contains(lower(tab_measure_label), '40 à 54 ans') THEN '40-54 ans'
            WHEN contains(lower(tab_measure_label), '55 à 64 ans') THEN '55-64 ans'
            WHEN contains(lower(tab_measure_label), '65 à 79 ans') THEN '65-79 ans'
            WHEN contains(lower(tab_measure_label), '80 ans') THEN '80 ans et plus'
        END AS tranche_age
    FROM cells
),
sums AS (
    SELECT geo, geo_object_label, time_period, sexe, tranche_age, coalesce(sum(obs_value), 0) AS population_exacte
    FROM classified WHERE sexe IS NOT NULL AND tranche_age IS NOT NULL
    GROUP BY geo, geo_object_label, time_period, sexe, tranche_age
),
shares AS (
    SELECT *,
        CASE WHEN sum(population_exacte) OVER (PARTITION BY geo, geo_object_label, time_period, sexe) <> 0
             THEN population_exacte / sum(population_exacte) OVER (PARTITION BY geo, geo_object_label, time_period, sexe)
             ELSE 0 END AS part_locale
    FROM sums
)
SELECT geo, geo_object_label, time_period, sexe, tranche_age,
    CASE tranche_age WHEN 'Moins de 15 ans' THEN 1 WHEN '15-24 ans' THEN 2 WHEN '25-39 ans' THEN 3 WHEN '40-54 ans' THEN 4 WHEN '55-64 ans' THEN 5 WHEN '65-79 ans' THEN 6 WHEN '80 ans et plus' THEN 7 END AS ord,
    population_exacte, part_locale,
    CASE WHEN sexe = 'Homme' THEN -part_locale ELSE part_locale END AS valeur_signee
FROM shares
