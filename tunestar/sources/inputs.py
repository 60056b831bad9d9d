"""Readers for the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "app_events")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "song_catalog")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "log_lines")


def song_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "song_docs")


def event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "event_paths")


def listener_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "listener_snapshot")
