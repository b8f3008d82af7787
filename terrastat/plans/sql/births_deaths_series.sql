-- Yearly births and deaths with each year's share of the territory total over all years and both series.
WITH src AS (
    SELECT * FROM observations
    WHERE id_tab = 'RFD_G1' AND tab_measure_label IN ('Nombre de naissances vivantes', 'Nombre de décès')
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
sums AS (
    SELECT geo, geo_object_label, time_period, tab_measure_label, coalesce(sum(obs_value), 0) AS total_groupe
    FROM cells GROUP BY geo, geo_object_label, time_period, tab_measure_label
)
SELECT geo, geo_object_label, time_period, tab_measure_label, total_groupe,
    sum(total_groupe) OVER t AS total,
    CASE WHEN sum(total_groupe) OVER t <> 0 THEN 100 * total_groupe / sum(total_groupe) OVER t ELSE 0 END AS part_groupe
FROM sums
WINDOW t AS (PARTITION BY geo, geo_object_label)
