"""Command line: run the whole job over folders of raw JSON files.

    spark-submit --py-files tunestar.zip tunestar/__main__.py etl \\
        --logs s3a://bucket/log_data --songs s3a://bucket/song_data \\
        --paths s3a://bucket/event_paths.parquet --warehouse s3a://bucket/music --database music

(or ``python -m tunestar etl ...`` where a Spark configuration is in place).
The Spark session (master, memory, ``spark.checkpoint.dir``) comes from the
submit configuration.  Prints one row count per table.  The command ``reset``
drops all tables of a warehouse and creates them empty.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tunestar import specs
from tunestar.config import apply_recommended_conf
from tunestar.plans.etl import etl_from_files
from tunestar.sources.catalog import Warehouse
from tunestar.sources.events_json import event_path_list, event_paths_from_json


def main(argv: list[str] | None = None) -> list[tuple[str, int]]:
    parser = argparse.ArgumentParser(prog="tunestar")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="raw JSON logs and song documents to staging and the star")
    etl.add_argument("--logs", required=True, help="folder of JSON Lines event logs")
    etl.add_argument("--songs", required=True, help="folder of one-document song files")
    etl.add_argument("--paths", required=True,
                     help='JSON paths of the event columns: a Parquet table of (position, path) or a file {"jsonpaths": [...]} ending in .json')
    reset = sub.add_parser("reset", help="drop all tables and create them empty")
    for command in (etl, reset):
        command.add_argument("--warehouse", required=True, help="folder holding the stored tables")
        command.add_argument("--database", default="music", help="catalog database of the tables")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tunestar-etl").getOrCreate()
    apply_recommended_conf(spark)
    wh = Warehouse(spark, args.warehouse, args.database)
    if args.command == "reset":
        wh.reset(specs.CREATE_ORDER)
        return [(spec.name, 0) for spec in specs.CREATE_ORDER]
    paths = event_paths_from_json(spark, args.paths) if args.paths.endswith(".json") else event_path_list(spark.read.parquet(args.paths))
    counts = [(r["table_name"], r["row_count"]) for r in
              etl_from_files(spark, args.logs, args.songs, paths, wh).collect()]
    for table, count in counts:
        print(f"{table}\t{count}")
    return counts


if __name__ == "__main__":
    main()
