-- Active establishments by sector, nine sectors (exact labels).
WITH src AS (
    SELECT * FROM observations
    WHERE id_tab = 'DEN_T4'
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
            WHEN tab_measure_label = 'Établissements – Industrie manufacturière, industries extractives et autres' THEN 'Industrie manufacturière, industries extractives et autres'
            WHEN tab_measure_label = 'Établissements – Activités immobilières' THEN 'Activités immobilières'
            WHEN tab_measure_label = 'Établissements – Activités spécialisées, scientifiques et techniques et activités de services administratifs et de soutien' THEN 'Activités spécialisées, scientifiques et techniques et activités de services administratifs et de soutien'
            WHEN tab_measure_label = 'Établissements – Construction' THEN 'Construction'
            WHEN tab_measure_label = 'Établissements – Information et communication' THEN 'Information et communication'
            WHEN tab_measure_label = 'Établissements – Administration publique, enseignement, santé humaine et action sociale' THEN 'Administration publique, enseignement, santé humaine et action sociale'
            WHEN tab_measure_label = 'Établissements – Commerce de gros et de détail, transports, hébergement et restauration' THEN 'Commerce de gros et de détail, transports, hébergement et restauration'
            WHEN tab_measure_label = 'Établissements – Activités financières et d''assurance' THEN 'Activités financières et d''assurance'
            WHEN tab_measure_label = 'Établissements – Autres activités de services' THEN 'Autres activités de services'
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
    CASE category WHEN 'Industrie manufacturière, industries extractives et autres' THEN 1 WHEN 'Activités immobilières' THEN 2 WHEN 'Activités spécialisées, scientifiques et techniques et activités de services administratifs et de soutien' THEN 3 WHEN 'Construction' THEN 4 WHEN 'Information et communication' THEN 5 WHEN 'Administration publique, enseignement, santé humaine et action sociale' THEN 6 WHEN 'Commerce de gros et de détail, transports, hébergement et restauration' THEN 7 WHEN 'Activités financières et d''assurance' THEN 8 WHEN 'Autres activités de services' THEN 9 END AS ord,
    total_groupe,
    sum(total_groupe) OVER t AS total,
    CASE WHEN sum(total_groupe) OVER t <> 0
         THEN 100 * total_groupe / sum(total_groupe) OVER t ELSE 0 END AS part_groupe
FROM sums
WINDOW t AS (PARTITION BY geo, geo_object_label, time_period)
