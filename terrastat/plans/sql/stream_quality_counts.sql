-- Counts of delivered, secret, missing and unparsable values per table and UTC release day.
WITH p AS (SELECT *, CASE WHEN obs_value IS NULL THEN 'null'
             WHEN trim(obs_value) = '' THEN 'empty'
             WHEN lower(trim(obs_value)) IN ('nd', 's') THEN 'secret'
             WHEN lower(trim(obs_value)) = 'nan' THEN 'nan'
             WHEN NOT regexp_full_match(regexp_replace(trim(obs_value), '^([^,]*),', '\1.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'text' END AS problem FROM observations)
SELECT id_tab, CAST(timezone('UTC', release_ts) AS DATE) AS release_day, count(*) AS n_rows,
    count(CASE WHEN problem = 'secret' THEN 1 END) AS n_secret,
    count(CASE WHEN problem IN ('null', 'empty', 'nan') THEN 1 END) AS n_missing,
    count(CASE WHEN problem = 'text' THEN 1 END) AS n_unparsable
FROM p GROUP BY ALL
