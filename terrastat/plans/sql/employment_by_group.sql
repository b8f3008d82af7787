-- People aged 15-64 with and without a job per socio-professional group.
WITH src AS (
    SELECT * FROM observations
    WHERE id_tab = 'EMP_T3'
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
folded AS (
    SELECT geo, geo_object_label, time_period, obs_value, translate(regexp_replace(lower(tab_measure_label), '\p{M}+', '', 'g'), 'àâäáãåçéèêëíìîïñóòôöõúùûüýÿ’‘', 'aaaaaaceeeeiiiinooooouuuuyy''''') AS f
    FROM cells
),
classified AS (
    SELECT geo, geo_object_label, time_period, obs_value,
        CASE WHEN contains(f, 'actif occupe') OR contains(f, 'actifs occupes') THEN 'Occupé' WHEN contains(f, 'actif') THEN 'Total' END AS act,
        CASE WHEN contains(f, 'agriculteurs') THEN 'Agriculteurs'
             WHEN contains(f, 'artisans') THEN 'Artisans, commerçants et chefs d’entreprise'
             WHEN contains(f, 'cadres et professions') THEN 'Cadres et professions intellectuelles supérieures'
             WHEN contains(f, 'professions intermediaires') THEN 'Professions intermédiaires'
             WHEN contains(f, 'employes') THEN 'Employés'
             WHEN contains(f, 'ouvriers') THEN 'Ouvriers' END AS csp
    FROM folded
),
g AS (
    SELECT geo, geo_object_label, time_period, csp,
        coalesce(sum(CASE WHEN act = 'Total' THEN obs_value END), 0) AS total,
        coalesce(sum(CASE WHEN act = 'Occupé' THEN obs_value END), 0) AS occupe
    FROM classified WHERE act IS NOT NULL AND csp IS NOT NULL
    GROUP BY geo, geo_object_label, time_period, csp
),
rows AS (
    SELECT geo, geo_object_label, time_period, csp, 'Avec Emploi' AS statut, occupe AS population_exacte, total FROM g
    UNION ALL
    SELECT geo, geo_object_label, time_period, csp, 'Sans Emploi', total - occupe, total FROM g
)
SELECT geo, geo_object_label, time_period, csp, statut, population_exacte,
    CASE WHEN total > 0 THEN population_exacte / total ELSE 0 END AS part_locale
FROM rows
