"""Loading published files into typed tables, so that analyses can start from the files themselves."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans.forum import committed_version
from tabwright.sources.files import files_in
from tabwright.sources.transport import TransportFile
from tabwright.sources.xmlrows import read_xml_rows, write_exact_csv


def import_transport_files(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Write every SAS transport file of ``folder`` as a Parquet table of its name under ``out`` and return the tables."""
    spark.dataSource.register(TransportFile)
    tables = {}
    for name, path in files_in(spark, folder, ".xpt").items():
        rows = spark.read.format("xport").load(path)
        rows.write.parquet(f"{out}/{name}")
        tables[name] = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
    return tables


def import_xml_dump(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Convert every XML dump file of ``folder`` to a headed CSV table and return where each table is.

    A file whose table is there already is left alone, and one without rows gets none. Each attempt writes to a folder
    of its own under ``<out>/<name>``, and only one that was finished counts.
    """
    tables = {}
    for name, path in files_in(spark, folder, ".xml").items():
        tables[name] = committed_version(spark, f"{out}/{name}")
        if tables[name] is None:
            rows = read_xml_rows(spark, path)
            if rows.columns:
                tables[name] = f"{out}/{name}/v-{uuid.uuid4().hex[:12]}"
                write_exact_csv(rows, tables[name])
    return {name: path for name, path in tables.items() if path}
