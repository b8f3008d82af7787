-- National density colour scale over the communes' latest density.
WITH rows AS (
    SELECT geo, geo_label, time_period, tab_measure, CASE WHEN regexp_full_match(regexp_replace(trim(obs_value), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(trim(obs_value), '^([^,]*),', '\1.') AS DOUBLE) END AS value
    FROM observations
    WHERE id_tab = 'POP_T1' AND geo_object_label = 'Commune' AND tab_measure IN ('POP', 'SUP')
),
wide AS (
    SELECT geo, geo_label, time_period,
        CASE WHEN count(CASE WHEN tab_measure = 'POP' THEN 1 END) = count(CASE WHEN tab_measure = 'POP' THEN value END)
             THEN max(CASE WHEN tab_measure = 'POP' THEN value END) END AS population,
        CASE WHEN count(CASE WHEN tab_measure = 'SUP' THEN 1 END) = count(CASE WHEN tab_measure = 'SUP' THEN value END)
             THEN max(CASE WHEN tab_measure = 'SUP' THEN value END) END AS superficie_ha
    FROM rows GROUP BY geo, geo_label, time_period
),
centres AS (
    SELECT code_commune, CASE WHEN regexp_full_match(regexp_replace(trim(latitude_centre), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(trim(latitude_centre), '^([^,]*),', '\1.') AS DOUBLE) END AS lat, CASE WHEN regexp_full_match(regexp_replace(trim(longitude_centre), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(trim(longitude_centre), '^([^,]*),', '\1.') AS DOUBLE) END AS lon FROM communes
),
density AS (
    SELECT w.geo, w.geo_label, w.time_period, c.lat, c.lon, w.population,
        w.superficie_ha / 100 AS superficie, w.population / (w.superficie_ha / 100) AS densite
    FROM wide w JOIN centres c ON w.geo = c.code_commune
    WHERE w.population IS NOT NULL AND w.superficie_ha IS NOT NULL AND w.superficie_ha > 0
      AND c.lat IS NOT NULL AND c.lon IS NOT NULL
),
latest AS (
    SELECT * FROM density
    QUALIFY row_number() OVER (PARTITION BY geo ORDER BY time_period DESC, densite DESC, geo_label DESC NULLS LAST) = 1
)
SELECT count(*) AS n_communes, coalesce(min(densite), 0) AS min_densite, max(densite) AS max_densite,
    coalesce(quantile_cont(densite, 0.98), 1500) AS p98
FROM latest
