"""Runs of reports that readers see whole or not at all.

A run writes its reports into a folder of its own. Its record, a single small file written
last, makes them known: readers look for records only, so a run that was stopped halfway
does not exist for them, and the one before it stays in sight.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.sources.sinks import read_report
from ledgerlens.sources.transactions import path_exists

RECORD = "run_info"
RECORDED = "finished_at string, format string, scorer string, model string, schemas map<string, string>"


def publish_run(spark: SparkSession, folder: str, fmt: str, schemas: dict[str, StructType], scorer: str, model: str | None = None) -> None:
    """Make the reports in ``folder`` known. ``schemas`` names each report's subfolder and its columns."""
    row = (datetime.now(timezone.utc).isoformat(timespec="microseconds"), fmt, scorer, model, {name: schema.json() for name, schema in schemas.items()})
    spark.createDataFrame([row], RECORDED).coalesce(1).write.mode("errorifexists").json(f"{folder}/{RECORD}")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The folder of the run under ``root`` that finished last, or None."""
    records = f"{root.rstrip('/')}/*/{RECORD}"
    try:
        found = spark.read.schema(RECORDED).json(records)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":  # no run has finished yet
            return None
        raise
    last = found.select("finished_at", F.regexp_extract("_metadata.file_path", rf"^(.*)/{RECORD}/", 1).alias("folder")).orderBy(F.desc("finished_at")).first()
    return last.folder if last else None


def read_run(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """A report of a finished run, typed as it was written."""
    if not path_exists(spark, f"{folder}/{RECORD}"):
        raise FileNotFoundError(f"no finished run in {folder}")
    record = spark.read.schema(RECORDED).json(f"{folder}/{RECORD}").first()
    return read_report(spark, f"{folder}/{report}", record.format, StructType.fromJson(json.loads(record.schemas[report])))
