-- Delivered rows whose value is not a plain number, with the reason.
SELECT * FROM (
    SELECT geo, geo_object_label, id_tab, tab_measure_label, time_period, obs_value, release_ts,
        CASE WHEN obs_value IS NULL THEN 'null'
             WHEN trim(obs_value) = '' THEN 'empty'
             WHEN lower(trim(obs_value)) IN ('nd', 's') THEN 'secret'
             WHEN lower(trim(obs_value)) = 'nan' THEN 'nan'
             WHEN NOT regexp_full_match(regexp_replace(trim(obs_value), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'text' END AS reason
    FROM observations
) WHERE reason IS NOT NULL
