"""terrastat: territorial statistical indicators on Spark.

The library reads a long-format indicator cube (one row per territory, source
table, year and measure label), keeps the current version of every cell, and
answers reports for every territory in one Spark job: label classification,
sums and shares, series, pivots, density and choropleth tables, data-quality
checks and the activity-gap model workflow.
"""

from terrastat.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
