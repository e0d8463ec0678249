"""Backfill from one bulk CSV file that holds the trade history of many sets."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import trim_space
from tessera.operators import fragment
from tessera.operators.quality import event_time
from tessera.plans.context import ArchiveRun
from tessera.sinks import tables
from tessera.sources.archives import header_map, open_in
from tessera.sources.folders import folder_files
from tessera.sources.large_csv import RANGE_BYTES, first_record, read_large_csv

NO_INSTANT = "no_instant"


def publish_history_dump(spark: SparkSession, folder: str, catalogs: str, out: str, archive_type: str = "trades",
                         range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Split the one CSV file in ``folder`` into daily fragments by row time; return what readers see.

    Its header names ``set_id``, ``time`` and the series of ``archive_type``; other
    columns are ignored.  Rows are numbered per set and day in file order.  Rows
    whose time names no instant are kept apart, and a file with a malformed part
    publishes nothing.
    """
    run = ArchiveRun(spark, catalogs)
    files = folder_files(spark, folder)
    file = files.select("folder", "path").collect()
    if len(file) != 1:
        raise ValueError(f"{folder} holds {len(file)} files instead of one dump")
    with open_in(*file[0]) as stream:
        place = header_map(first_record(stream))
    series = [s for s in run.catalog.series_by_type[archive_type] if s.lower() in place]
    run_id = tables.next_run_id(spark, out)
    records = read_large_csv(files, range_bytes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        broken = records.where(F.col("error").isNotNull()).select("path", "error").distinct()
        if not broken.isEmpty():
            tables.write_quarantine(broken, out, run_id)
            return tables.published_fragments(spark, out)
        time = trim_space(F.get("fields", F.lit(place["time"])))
        rows = records.select("row_no", F.get("fields", F.lit(place["set_id"])).alias("set_id"), time.alias("time"), event_time(time).alias("at"), "fields")
        lost = rows.where(F.col("at").isNull()).select("row_no", "set_id", "time", F.lit(NO_INSTANT).alias("error"))

        dated = rows.where(F.col("at").isNotNull()).withColumn("day", F.to_date("at"))
        order = Window.partitionBy("set_id", "day").orderBy("row_no")
        dated = dated.withColumn("row_no", (F.row_number().over(order) - 1).cast("bigint"))
        cells = F.array(*(F.struct(F.lit(s).alias("series"), trim_space(F.get("fields", F.lit(place[s.lower()]))).alias("value")) for s in series))
        values = dated.select("set_id", "day", "row_no", "time", F.inline(cells)).where(F.length("value") > 0)
        tables.write_fragments(fragment.normalize_values(values.select(*fragment.FRAGMENT_COLUMNS), run.precision), out, run_id)

        written = tables.read_log(spark, out, "fragments")
        counted = values.limit(0) if written is None else written.where(F.col("run_id") == run_id)
        days = dated.select("set_id", F.lit(archive_type).alias("archive_type"), "day").distinct()
        tables.write_manifest(fragment.fragment_manifest(days, days.limit(0), counted, run.catalog), out, run_id)
        tables.write_rejected_rows(lost, out, run_id)
    finally:
        records.unpersist()
    return tables.published_fragments(spark, out)
