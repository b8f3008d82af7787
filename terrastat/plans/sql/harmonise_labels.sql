-- Every delivered label with its single wording across releases.
WITH labels AS (
    SELECT id_tab, tab_measure_label, count(*) AS n_rows FROM observations GROUP BY id_tab, tab_measure_label
),
aliases AS (
    SELECT id_tab, label_2023, min(label_2022) AS label_2022 FROM label_aliases GROUP BY id_tab, label_2023
)
SELECT l.id_tab, l.tab_measure_label,
    coalesce(a.label_2022, l.tab_measure_label) AS harmonised_label,
    coalesce(a.label_2022, l.tab_measure_label) <> l.tab_measure_label AS changed,
    l.n_rows
FROM labels l LEFT JOIN aliases a ON a.id_tab = l.id_tab AND a.label_2023 = l.tab_measure_label
