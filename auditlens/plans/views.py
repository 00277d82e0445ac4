"""Named views for SQL and BI clients.

``register_views`` exposes the star tables and the two reporting views as
session views, so analysts can query them with ``spark.sql``. The views are
the same lazy DataFrames the jobs use; nothing is computed until queried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from . import risk
from .etl import star_tables
from .warehouse import Warehouse

# The two reporting view names.
HIGH_RISK_VIEW = "vw_high_risk_centers"
PERFORMANCE_VIEW = "vw_center_performance_summary"


def register_views(wh: Warehouse) -> DataFrame:
    """Register star tables and reporting views; returns (view_name) rows."""
    names = []
    for name, df in star_tables(wh).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    risk.high_risk_centers(wh).createOrReplaceTempView(HIGH_RISK_VIEW)
    risk.center_performance_summary(wh).createOrReplaceTempView(PERFORMANCE_VIEW)
    names += [HIGH_RISK_VIEW, PERFORMANCE_VIEW]
    return wh.spark.createDataFrame([(n,) for n in names], "view_name string")
