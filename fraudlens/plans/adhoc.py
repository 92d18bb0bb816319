"""Ad-hoc SQL over the result tables.

Registers each table as a temporary view under its name and runs the
caller's query in Spark SQL. Errors are raised, not hidden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def adhoc_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Run ``query`` with every table of ``tables`` visible under its name.

    The names must be free in the session, and are free again afterwards.
    """
    made = []
    try:
        for name, df in tables.items():
            df.createTempView(name)
            made.append(name)
        return spark.sql(query)
    finally:
        for name in made:
            spark.catalog.dropTempView(name)
