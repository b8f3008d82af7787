-- Yearly new legal units by legal form, 'Ensemble' kept beside its parts.
WITH src AS (
    SELECT * FROM observations
    WHERE id_tab = 'DEN_G1'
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
    SELECT geo, geo_object_label, time_period, tab_measure_label,
        CASE
            WHEN contains(lower(tab_measure_label), 'société par actions simplifiée') THEN 'Société par actions simplifiée'
            WHEN contains(lower(tab_measure_label), 'société à responsabilité limitée') THEN 'Société à responsabilité limitée'
            WHEN contains(lower(tab_measure_label), 'entrepreneur individuel') THEN 'Entrepreneur individuel'
            WHEN contains(lower(tab_measure_label), 'ensemble') THEN 'Ensemble'
            WHEN contains(lower(tab_measure_label), 'autres sociétés') THEN 'Autres sociétés'
        END AS forme,
        obs_value AS value
    FROM cells
)
SELECT * FROM classified WHERE forme IS NOT NULL
