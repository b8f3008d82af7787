-- Every label of every table: years, rows, distinct territories.
SELECT id_tab, tab_measure, tab_measure_label,
    min(time_period) AS first_year, max(time_period) AS last_year,
    count(DISTINCT time_period) AS n_years, count(*) AS n_rows,
    count(DISTINCT (geo, geo_object_label)) AS n_territories
FROM observations
GROUP BY id_tab, tab_measure, tab_measure_label
