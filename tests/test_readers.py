"""Delivered territory lists as CSV and outlines as one FeatureCollection; all rows are made up."""

import json
import os
from terrastat.sources.tables import read_territories_csv


def test_territories_from_csv(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "territories.csv"), "w", encoding="utf-8") as file:
        file.write('geo,geo_label,geo_object_label\n01001,"Abergement, L\'",Commune\n2A,,Département\n')
    rows = read_territories_csv(spark, os.path.join(scratch_dir, "territories.csv")).select("geo", "geo_label", "geo_object_label").collect()
    assert {tuple(r) for r in rows} == {("01001", "Abergement, L'", "Commune"), ("2A", None, "Département")}
