"""User transforms: derived, dropped and checked values, on rows built here."""

import collections
import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera import jobs
from tessera.operators.catalog import LayoutCatalog
from tessera.operators.transforms import TRANSFORM_ERROR, Transform, failed_archives, fragment_with_transforms, transformed_cells
from tessera.plans.context import ArchiveRun

DAY = dt.date(2024, 1, 5)
RECORDS = "set_id string, archive_type string, day date, path string, row_no bigint, fields array<string>, header map<string,int>"


@pytest.fixture(scope="module")
def catalog(spark):
    layouts = spark.createDataFrame(
        [("trades", "time", 3, 1, "trades_dir", "trades")],
        "archive_type string, time_title string, time_index int, lookback_days int, legacy_dir string, legacy_kind string",
    )
    columns = spark.createDataFrame(
        [
            ("trades", 0, "price", "price", 1),
            ("trades", 1, "qty", "qty", 2),
            ("trades", 2, "purchase_price", "price", 1),
            ("trades", 3, "side", "side", 4),
        ],
        "archive_type string, column_ordinal int, series string, title string, source_index int",
    )
    return LayoutCatalog(layouts, columns)


HEADER = {"id": 0, "price": 1, "qty": 2, "time": 3, "side": 4}
# Made-up trade rows: a headed file a.csv and a headerless file b.csv.
ROWS = [
    ("s0", "trades", DAY, "a.csv", 0, ["1", "10.5", "2", "1000", "purchase"], HEADER),
    ("s0", "trades", DAY, "a.csv", 1, ["2", "11", " ", "1001", "sale"], HEADER),
    ("s1", "trades", DAY, "b.csv", 0, ["3", "9", "4", "2000", "purchase"], None),
    ("s1", "trades", DAY, "b.csv", 1, ["4", "8", "x", "2001", "sale"], None),
]


def rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_transform_derives_drops_and_checks(spark, catalog):
    records = spark.createDataFrame(ROWS, RECORDS)
    transforms = {
        # Blank unless the trade is a purchase: the value is dropped from that series only.
        "purchase_price": Transform(lambda v, field: F.when(field("side", 4) == "purchase", v)),
        # Quantity must be a whole number, else the archive fails.
        "qty": Transform(lambda v, field: v, check=lambda v, field: F.trim(v).rlike("^[0-9]*$")),
        # Time in seconds rather than milliseconds.
        "_time": Transform(lambda v, field: (v.cast("bigint") / 1000).cast("bigint").cast("string")),
    }
    got = rows(fragment_with_transforms(records, catalog, transforms))
    assert got == collections.Counter(
        [
            ("s0", "price", DAY, 0, "1", "10.5"),
            ("s0", "qty", DAY, 0, "1", "2"),
            ("s0", "purchase_price", DAY, 0, "1", "10.5"),
            ("s0", "side", DAY, 0, "1", "purchase"),
            ("s0", "price", DAY, 1, "1", "11"),
            ("s0", "side", DAY, 1, "1", "sale"),
        ]
    )
    failed = {tuple(r) for r in failed_archives(transformed_cells(records, catalog, transforms)).collect()}
    assert failed == {("b.csv", TRANSFORM_ERROR)}


def test_pandas_udf_transform(spark, catalog):
    @pandas_udf("string")
    def shout(s: pd.Series) -> pd.Series:
        return s.str.upper()

    records = spark.createDataFrame(ROWS[:1], RECORDS)
    got = rows(fragment_with_transforms(records, catalog, {"side": Transform(lambda v, field: shout(v))}))
    assert ("s0", "side", DAY, 0, "1000", "PURCHASE") in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_transforms_equals_fast_path(spark, data_dir, scale):
    root = str(data_dir / scale)
    run = ArchiveRun(spark, root)
    assert rows(run.transformed_fragments({})) == rows(jobs.ingest_archives_daily(spark, root))


def test_transforms_decode_files_once_after_the_audit(spark, data_dir):
    """Verdicts and failed checks are stored, so the plan of the rows opens the files only for the rows."""
    plan = ArchiveRun(spark, str(data_dir / "odd")).transformed_fragments({})._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
