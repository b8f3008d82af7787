-- Dirt per table and year.
WITH p AS (SELECT *, CASE WHEN obs_value IS NULL THEN 'null'
             WHEN trim(obs_value) = '' THEN 'empty'
             WHEN lower(trim(obs_value)) IN ('nd', 's') THEN 'secret'
             WHEN lower(trim(obs_value)) = 'nan' THEN 'nan'
             WHEN NOT regexp_full_match(regexp_replace(trim(obs_value), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'text' END AS problem FROM observations),
per_cell AS (
    SELECT id_tab, time_period, geo, geo_object_label, tab_measure_label,
        count(DISTINCT release_ts) AS releases
    FROM observations GROUP BY ALL
),
d AS (
    SELECT id_tab, time_period, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM observations) GROUP BY ALL
),
s AS (
    SELECT id_tab, time_period, count(*) AS n_rows,
        count(CASE WHEN problem IN ('null', 'empty') THEN 1 END) AS n_null,
        count(CASE WHEN problem = 'secret' THEN 1 END) AS n_secret,
        count(CASE WHEN problem IN ('nan', 'text') THEN 1 END) AS n_unparsable
    FROM p GROUP BY ALL
),
c AS (
    SELECT id_tab, time_period, count(*) AS n_cells, count(CASE WHEN releases > 1 THEN 1 END) AS n_revised_cells
    FROM per_cell GROUP BY ALL
)
SELECT s.id_tab, s.time_period, s.n_rows, c.n_cells, s.n_null, s.n_secret, s.n_unparsable,
    s.n_rows - d.n_distinct AS n_exact_repeats, c.n_revised_cells
FROM s JOIN c USING (id_tab, time_period) JOIN d USING (id_tab, time_period)
