"""Fragment table, manifest and zipped CSV export, on small rows built here."""

import collections
import datetime as dt
import io
import tracemalloc
import zipfile

import pyarrow as pa

from tessera.operators.fragment import upsert_fragments
from tessera.sinks import tables
from tessera.sinks.exports import _writer, export_zipped_csv, read_fragment_exports

D1 = dt.date(2026, 1, 15)
D2 = dt.date(2026, 1, 16)
FRAG = "set_id string, series string, day date, row_no bigint, time string, value string"
MAN = "set_id string, archive_type string, day date, series string, n_rows bigint"

# Made-up fragment rows, with cells that need quoting and a blank time.
ROWS = [
    ("s1", "price", D1, 0, "1000", "10.5"),
    ("s1", "price", D1, 2, "1001", 'say "hi", then\nleave'),
    ("s1", "price", D1, 5, "", "7"),
    ("s1", "qty", D1, 0, "1000", "3"),
    ("s2", "price", D2, 0, "2000", "a,b"),
]
MANIFEST = [
    ("s1", "trades", D1, "price", 3),
    ("s1", "trades", D1, "qty", 1),
    ("s1", "trades", D1, "side", 0),
    ("s2", "trades", D2, "price", 1),
]


def counter(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_export_writes_one_zip_per_fragment(spark, scratch):
    frags = spark.createDataFrame(ROWS, FRAG)
    written = {(r.set_id, r.series, r.day): r for r in export_zipped_csv(frags, spark.createDataFrame(MANIFEST, MAN), str(scratch)).collect()}
    assert {k: r.n_rows for k, r in written.items()} == {(m[0], m[3], m[2]): m[4] for m in MANIFEST}
    with zipfile.ZipFile(scratch / "fragments/s1/price/2026-01-15.zip") as zf:
        assert zf.namelist() == ["s1-price-2026-01-15.csv"]
        text = zf.read("s1-price-2026-01-15.csv").decode()
    assert text == 'time,price\n1000,10.5\n1001,"say ""hi"", then\nleave"\n,7\n'
    with zipfile.ZipFile(scratch / "fragments/s1/side/2026-01-15.zip") as zf:
        assert zf.read("s1-side-2026-01-15.csv") == b"time,side\n"


def test_export_round_trip(spark, scratch):
    frags = spark.createDataFrame(ROWS, FRAG)
    export_zipped_csv(frags, spark.createDataFrame(MANIFEST, MAN), str(scratch)).collect()
    back = counter(read_fragment_exports(spark, str(scratch)))
    dense, seen = collections.Counter(), collections.Counter()
    for r in sorted(ROWS, key=lambda r: (r[0], r[1], r[2], r[3])):
        key = r[:3]
        dense[(*key, seen[key], r[4], r[5])] += 1
        seen[key] += 1
    assert back == dense


def test_export_sorts_lines_once_and_read_takes_paths_apart_per_file(spark, scratch):
    frags = spark.createDataFrame(ROWS, FRAG)
    written = export_zipped_csv(frags, spark.createDataFrame(MANIFEST, MAN), str(scratch))
    assert written._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    written.collect()
    per_row, per_file = read_fragment_exports(spark, str(scratch))._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")
    assert "regexp_extract" not in per_row
    assert "regexp_extract" in per_file


def test_read_of_a_file_with_one_column_has_null_values(spark, scratch):
    folder = scratch / "fragments/s1/price"
    folder.mkdir(parents=True)
    with zipfile.ZipFile(folder / "2026-01-15.zip", "w") as zf:
        zf.writestr("s1-price-2026-01-15.csv", "time\n1000\n")  # made up; exports have two columns
    assert [tuple(r) for r in read_fragment_exports(spark, str(scratch)).collect()] == [("s1", "price", D1, 0, "1000", None)]


def test_export_writes_columns_without_an_object_per_row(scratch):
    n = 100_000
    lines = [f"{i},1\n" for i in range(n)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(["s1"] * n), pa.array(["price"] * (n - 1) + ["qty"]), pa.array(["2026-01-15"] * n), pa.array(lines)],
        names=["set_id", "series", "day_text", "line"],
    )
    halves = [batch.slice(0, n // 2), batch.slice(n // 2)]  # a fragment goes on in the next batch
    tracemalloc.start()
    written = pa.Table.from_batches(_writer(str(scratch))(iter(halves))).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(r["series"], r["n_rows"]) for r in written] == [("price", n - 1), ("qty", 1)]
    with zipfile.ZipFile(scratch / "fragments/s1/price/2026-01-15.zip") as zf:
        assert zf.read("s1-price-2026-01-15.csv").decode() == "time,price\n" + "".join(lines[:-1])
    assert peak < 2_000_000


def test_export_replaces_existing_file(spark, scratch):
    frags = spark.createDataFrame(ROWS, FRAG)
    manifest = spark.createDataFrame(MANIFEST, MAN)
    export_zipped_csv(frags, manifest, str(scratch)).collect()
    export_zipped_csv(frags.where("series != 'qty'"), manifest, str(scratch)).collect()
    with zipfile.ZipFile(io.BytesIO((scratch / "fragments/s1/qty/2026-01-15.zip").read_bytes())) as zf:
        assert zf.read("s1-qty-2026-01-15.csv") == b"time,qty\n"
    leftovers = [p for p in scratch.rglob("*.tmp")]
    assert leftovers == []


def test_published_table_honours_emptied_fragments(spark, scratch):
    out = str(scratch)
    old = spark.createDataFrame(ROWS, FRAG)
    tables.publish(old, spark.createDataFrame(MANIFEST, MAN), out, 1)
    assert counter(tables.published_fragments(spark, out)) == counter(old)
    # A second run rebuilds day D1 of s1: price keeps one row, qty becomes empty.
    new = spark.createDataFrame([("s1", "price", D1, 0, "1000", "11")], FRAG)
    new_manifest = spark.createDataFrame(
        [("s1", "trades", D1, "price", 1), ("s1", "trades", D1, "qty", 0), ("s1", "trades", D1, "side", 0)], MAN
    )
    tables.publish(new, new_manifest, out, 2)
    expected = counter(upsert_fragments(old, new, new_manifest))
    assert counter(tables.published_fragments(spark, out)) == expected
    assert sum(expected.values()) == 2
    # Publishing the same run again changes nothing.
    tables.publish(new, new_manifest, out, 2)
    assert counter(tables.published_fragments(spark, out)) == expected


def test_fragments_share_files(spark, scratch):
    """The number of files follows the amount of data, and set names that look like numbers stay text."""
    keys = [(f"{i:04d}", s, D1) for i in range(60) for s in ("price", "qty")]
    rows = spark.createDataFrame([(*k, n, "1000", "7") for k in keys for n in range(2)], FRAG)
    manifest = spark.createDataFrame([(i, "trades", d, s, 2) for i, s, d in keys], MAN)
    tables.publish(rows, manifest, str(scratch), 1)
    assert counter(tables.published_fragments(spark, str(scratch))) == counter(rows)
    assert len(list((scratch / "fragments").rglob("*.parquet"))) <= 8
    assert counter(tables.written_rows(spark, str(scratch), 1)) == collections.Counter({k: 2 for k in keys})


def test_upsert_is_idempotent(spark):
    old = spark.createDataFrame(ROWS, FRAG)
    new = spark.createDataFrame([("s2", "price", D2, 0, "2000", "b")], FRAG)
    manifest = spark.createDataFrame([("s2", "trades", D2, "price", 1)], MAN)
    once = upsert_fragments(old, new, manifest)
    assert counter(upsert_fragments(once, new, manifest)) == counter(once)


def test_refresh_tick_writes_ready_days_and_plan(spark, data_dir, scratch):
    from tessera import jobs
    from tessera.plans import maintenance
    from tessera.plans.context import ArchiveRun

    root = str(data_dir / "odd")
    out = str(scratch)
    items = maintenance.perform_refresh_tick(ArchiveRun(spark, root), out)
    assert counter(items) == counter(jobs.run_refresh_tick(spark, root))
    assert counter(tables.published_fragments(spark, out)) == counter(jobs.repair_incomplete_days(spark, root))
    plan = tables.read_log(spark, out, "downloads")
    assert counter(plan.drop("run_id")) == counter(jobs.plan_downloads(spark, root))

    # A repeated tick with unchanged inputs writes nothing new.
    def snapshot():
        return sorted(str(p.relative_to(scratch)) for p in scratch.rglob("*") if p.is_file())

    before = snapshot()
    again = maintenance.perform_refresh_tick(ArchiveRun(spark, root), out)
    assert counter(again) == counter(items)
    assert snapshot() == before
