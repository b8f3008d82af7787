-- Territory a report opens on: zone type Commune, no saved code, so the first by name.
WITH cat AS (
    SELECT geo, geo_object_label, min(nullif(trim(geo_label), '')) AS geo_label
    FROM territories WHERE geo IS NOT NULL GROUP BY geo, geo_object_label
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY geo_object_label ORDER BY geo_label ASC NULLS LAST, geo ASC) AS INTEGER) AS rank
    FROM cat
)
SELECT geo, geo_object_label, geo_label FROM ranked
WHERE geo_object_label = 'Commune' AND rank = 1
