-- Measure and modalities of every distinct label.
WITH labels AS (SELECT DISTINCT id_tab, tab_measure_label FROM observations)
SELECT id_tab, tab_measure_label,
    CASE WHEN strpos(tab_measure_label, ' – ') > 0 THEN substr(tab_measure_label, 1, strpos(tab_measure_label, ' – ') - 1) ELSE tab_measure_label END AS measure,
    CASE WHEN strpos(tab_measure_label, ' – ') > 0 THEN string_split(substr(tab_measure_label, strpos(tab_measure_label, ' – ') + 3), ' x ') ELSE []::VARCHAR[] END AS modalities,
    CAST(CASE WHEN strpos(tab_measure_label, ' – ') > 0 THEN len(string_split(substr(tab_measure_label, strpos(tab_measure_label, ' – ') + 3), ' x ')) ELSE 0 END AS INTEGER) AS n_modalities
FROM labels
