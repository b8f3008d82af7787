-- Men's minus women's activity rate (15-64) per commune and year.
WITH src AS (
    SELECT * FROM observations
    WHERE geo_object_label = 'Commune' AND id_tab = 'EMP_T1'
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
aliases AS (SELECT id_tab, label_2023, min(label_2022) AS label_2022 FROM label_aliases GROUP BY ALL),
h AS (
    SELECT c.geo, c.time_period, coalesce(a.label_2022, c.tab_measure_label) AS label, c.obs_value
    FROM cells c LEFT JOIN aliases a ON a.id_tab = c.id_tab AND a.label_2023 = c.tab_measure_label
),
g AS (
    SELECT geo, time_period,
        count(CASE WHEN label = 'Taux d''activité des 15 à 64 ans – Hommes' THEN 1 END) AS nm,
        count(CASE WHEN label = 'Taux d''activité des 15 à 64 ans – Femmes' THEN 1 END) AS nw,
        max(CASE WHEN label = 'Taux d''activité des 15 à 64 ans – Hommes' THEN obs_value END) AS act_men,
        max(CASE WHEN label = 'Taux d''activité des 15 à 64 ans – Femmes' THEN obs_value END) AS act_women
    FROM h GROUP BY ALL
)
SELECT geo, time_period, act_men, act_women, act_men - act_women AS gap FROM g WHERE nm > 0 AND nw > 0
