"""Parquet readers with declared schemas.

Each reader takes the path of one Parquet table (a file or a folder). The
declared schema is applied at the scan, so column pruning and filter pushdown
reach the files, and a type change in the landing zone fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Raw card payments as delivered, one row per delivery."""
    return _read(spark, path, schemas.RAW_PAYMENTS)


def read_cardholders(spark: SparkSession, path: str) -> DataFrame:
    """Raw card holder profiles."""
    return _read(spark, path, schemas.CARDHOLDERS)


def read_dispositions(spark: SparkSession, path: str) -> DataFrame:
    """Append-only log of analyst decisions."""
    return _read(spark, path, schemas.DISPOSITIONS)


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """Reference places with their centre positions."""
    return _read(spark, path, schemas.CITIES)


def read_city_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of distant reference places."""
    return _read(spark, path, schemas.CITY_PAIRS)
