-- Every commune outline with its département code and whether that outline exists.
SELECT c.code, CASE WHEN starts_with(c.code, '97') OR starts_with(c.code, '98') THEN substr(c.code, 1, 3) ELSE substr(c.code, 1, 2) END AS dep,
    EXISTS (SELECT 1 FROM boundaries d WHERE d.layer = 'departements' AND d.code = CASE WHEN starts_with(c.code, '97') OR starts_with(c.code, '98') THEN substr(c.code, 1, 3) ELSE substr(c.code, 1, 2) END) AS dep_outline_found
FROM boundaries c WHERE c.layer = 'communes'
