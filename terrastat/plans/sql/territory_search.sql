-- Territories matching every term of 'saint sur' at a word start of code or name.
WITH cat AS (
    SELECT geo, geo_object_label, min(nullif(trim(geo_label), '')) AS geo_label
    FROM territories WHERE geo IS NOT NULL GROUP BY geo, geo_object_label
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY geo_object_label ORDER BY geo_label ASC NULLS LAST, geo ASC) AS INTEGER) AS rank
    FROM cat
)
SELECT geo, geo_object_label, geo_label, rank FROM ranked
WHERE (regexp_matches(geo, '(?i)(^|[^\pL-])saint') OR coalesce(regexp_matches(geo_label, '(?i)(^|[^\pL-])saint'), false)) AND (regexp_matches(geo, '(?i)(^|[^\pL-])sur') OR coalesce(regexp_matches(geo_label, '(?i)(^|[^\pL-])sur'), false))
