"""Groups of communes with similar families, dwellings and occupations."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.plans.reports import REPORTS, share_report
from terrastat.session import checkpoint_dir

#: Reports of which the shares make up a profile.
PROFILE_REPORTS = ("family_composition", "dwelling_type", "socio_professional_groups")
#: Share of rows that may still change their group in the last turn, and turns at most.
UNSETTLED, TURNS = 0.001, 200


def profiles(raw: DataFrame, year: int = 2022) -> DataFrame:
    """One row per commune with all three reports: ``geo`` and its shares in a fixed order.

    A category that a commune lacks has a share of 0.
    """
    rows = raw.where((F.col("geo_object_label") == "Commune") & (F.col("time_period") == year))
    parts = [share_report(rows, REPORTS[name]).select("geo", F.lit(name).alias("report"), "category", "part_groupe") for name in PROFILE_REPORTS]
    parts = reduce(DataFrame.unionByName, parts)
    share = lambda name, category: F.max(F.when((F.col("report") == name) & (F.col("category") == category), F.col("part_groupe")))
    shares = [F.coalesce(share(name, category), F.lit(0.0)) for name in PROFILE_REPORTS for category in REPORTS[name].classifier.categories]
    complete = reduce(lambda a, b: a & b, (F.bool_or(F.col("report") == name) for name in PROFILE_REPORTS))
    return parts.groupBy("geo").agg(F.array(*shares).alias("profile"), complete.alias("complete")).where("complete").drop("complete")


def nearest_centre(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add ``nearest``, the number of the closest centre from 0, and ``gap``, the distance to it."""

    @F.pandas_udf("nearest int, gap double")
    def near(profile: pd.Series) -> pd.DataFrame:
        points = np.stack(profile) if len(profile) else np.zeros((0, centres.shape[1]))
        gaps = np.stack([np.sqrt(((points - centre) ** 2).sum(axis=1)) for centre in centres], axis=1)
        return pd.DataFrame({"nearest": gaps.argmin(axis=1).astype(np.int32), "gap": gaps.min(axis=1)})

    return rows.withColumn("near", near("profile")).select(*rows.columns, "near.*")


def _means(placed: DataFrame, size: int) -> np.ndarray:
    """The mean profile of each group; as many rows as groups go to the driver."""
    means = placed.groupBy("nearest").agg(*(F.avg(F.col("profile")[i]).alias(f"m{i}") for i in range(size)))
    return np.array([list(r)[1:] for r in means.orderBy("nearest").collect()], float).reshape(-1, size)


def typology(rows: DataFrame, groups: int = 8, seed: int = 1) -> DataFrame:
    """Put every profile into one of ``groups`` groups with a small sum of squared distances.

    Returns ``geo``, ``groupe`` from 1 on and ``distance`` to the mean of the group. The
    groups found by k-means are refined until each profile, but for one in a thousand, is in
    the group with the nearest mean. A group that loses its members gets the profile
    furthest from its own mean, so there are always ``groups`` of them, or one for each
    distinct profile if these are fewer.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.select("geo", "profile").checkpoint()
    total = rows.count()
    if not total:
        return rows.select("geo", F.lit(0).alias("groupe"), F.lit(0.0).alias("distance"))
    size = len(rows.first()["profile"])
    wanted = rows.select("profile").distinct().limit(groups).count()
    if wanted > 1:
        vectors = rows.select(array_to_vector("profile").alias("features"))
        centres = np.array(KMeans(k=wanted, seed=seed, maxIter=50).fit(vectors).clusterCenters())
    else:
        centres = np.array([rows.first()["profile"]], float)
    for _ in range(TURNS):
        placed = nearest_centre(rows, centres).checkpoint()
        means = _means(placed, size)
        if len(means) < wanted:
            far = placed.orderBy(F.desc("gap"), "geo").first()["profile"]
            centres = np.vstack([means, far])
            continue
        moved = nearest_centre(placed.withColumnRenamed("nearest", "group").drop("gap"), means).where("nearest != group").count()
        if moved <= UNSETTLED * total:
            break
        centres = means

    @F.pandas_udf("double")
    def distance(profile: pd.Series, group: pd.Series) -> pd.Series:
        return pd.Series(np.sqrt(((np.stack(profile) - means[group]) ** 2).sum(axis=1)) if len(profile) else [], dtype=float)

    return placed.select("geo", (F.col("nearest") + 1).alias("groupe"), distance("profile", "nearest").alias("distance"))
