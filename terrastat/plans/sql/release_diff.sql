-- Cells revised by a later release, with first and latest value.
WITH per_release AS (
    SELECT geo, geo_object_label, id_tab, tab_measure_label, time_period, release_ts, max(obs_value) AS raw
    FROM observations GROUP BY ALL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY geo, geo_object_label, id_tab, tab_measure_label, time_period ORDER BY release_ts) AS up,
        row_number() OVER (PARTITION BY geo, geo_object_label, id_tab, tab_measure_label, time_period ORDER BY release_ts DESC) AS down,
        count(*) OVER (PARTITION BY geo, geo_object_label, id_tab, tab_measure_label, time_period) AS n_releases
    FROM per_release
),
f AS (SELECT * FROM ranked WHERE up = 1 AND n_releases > 1),
l AS (SELECT * FROM ranked WHERE down = 1 AND n_releases > 1)
SELECT f.geo, f.geo_object_label, f.id_tab, f.tab_measure_label, f.time_period,
    f.release_ts AS first_release, l.release_ts AS latest_release,
    f.raw AS first_raw, l.raw AS latest_raw,
    CASE WHEN regexp_full_match(regexp_replace(trim(f.raw), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(trim(f.raw), '^([^,]*),', '\1.') AS DOUBLE) END AS first_value, CASE WHEN regexp_full_match(regexp_replace(trim(l.raw), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(trim(l.raw), '^([^,]*),', '\1.') AS DOUBLE) END AS latest_value,
    (CASE WHEN regexp_full_match(regexp_replace(trim(l.raw), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(trim(l.raw), '^([^,]*),', '\1.') AS DOUBLE) END) - (CASE WHEN regexp_full_match(regexp_replace(trim(f.raw), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(trim(f.raw), '^([^,]*),', '\1.') AS DOUBLE) END) AS change,
    CAST(f.n_releases AS INTEGER) AS n_releases
FROM f JOIN l USING (geo, geo_object_label, id_tab, tab_measure_label, time_period)
