"""Stock, roster and access analytics for a warehouse network, built on Apache Spark.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. The source is a
directory of Parquet tables or a mapping from table names to DataFrames.
"""

from shelfshift.session import build_session
from shelfshift.sources.outputs import Output
from shelfshift.sources.tables import Database, open_database

__all__ = ["Database", "Output", "build_session", "open_database"]
