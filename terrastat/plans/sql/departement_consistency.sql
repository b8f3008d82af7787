-- Published département values against the sum of their communes.
WITH src AS (
    SELECT * FROM observations
    WHERE geo_object_label IN ('Commune', 'Département')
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
counts AS (SELECT * FROM cells WHERE tab_measure NOT IN ('TX', 'REV', 'SAL', 'SUP')),
d AS (SELECT geo, id_tab, tab_measure_label, time_period, obs_value AS dep_value FROM counts WHERE geo_object_label = 'Département'),
c AS (
    SELECT CASE WHEN starts_with(geo, '97') OR starts_with(geo, '98') THEN substr(geo, 1, 3) ELSE substr(geo, 1, 2) END AS geo, id_tab, tab_measure_label, time_period,
        sum(obs_value) AS communes_sum, count(*) AS n_communes,
        count(CASE WHEN obs_value IS NULL THEN 1 END) AS n_null
    FROM counts WHERE geo_object_label = 'Commune' GROUP BY ALL
)
SELECT d.geo, d.id_tab, d.tab_measure_label, d.time_period, d.dep_value, c.communes_sum,
    coalesce(c.n_communes, 0) AS n_communes, coalesce(c.n_null, 0) AS n_null,
    CASE WHEN d.dep_value IS NOT NULL AND c.communes_sum IS NOT NULL AND d.dep_value <> 0
         THEN abs(d.dep_value - c.communes_sum) / abs(d.dep_value) END AS rel_diff
FROM d LEFT JOIN c USING (geo, id_tab, tab_measure_label, time_period)
