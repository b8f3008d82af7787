-- Changes over 5 median deviations from the median change of the same indicator elsewhere.
WITH src AS (
    SELECT * FROM observations
    WHERE TRUE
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
changes AS (
    SELECT *, ln(value / previous_value) AS change FROM (
        SELECT geo, geo_object_label, id_tab, tab_measure_label, time_period, obs_value AS value,
            lag(time_period) OVER s AS previous_year, lag(obs_value) OVER s AS previous_value
        FROM cells WHERE obs_value IS NOT NULL
        WINDOW s AS (PARTITION BY geo, geo_object_label, id_tab, tab_measure_label ORDER BY time_period))
    WHERE value > 0 AND previous_value > 0
),
centred AS (
    SELECT *, median(change) OVER (PARTITION BY geo_object_label, id_tab, tab_measure_label, time_period, previous_year) AS median_change
    FROM changes
),
spread AS (
    SELECT *, median(abs(change - median_change)) OVER (PARTITION BY geo_object_label, id_tab, tab_measure_label, time_period, previous_year) AS spread
    FROM centred
)
SELECT geo, geo_object_label, id_tab, tab_measure_label, time_period, value, previous_year, previous_value, change, median_change,
    (change - median_change) / spread AS score
FROM spread WHERE spread >= 1e-9 AND abs((change - median_change) / spread) > 5
