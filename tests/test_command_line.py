"""The command line lists the jobs and runs one to Parquet."""

from tessera import __main__ as cli
from tessera import jobs


def test_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"ingest_archives_daily", "plan_downloads", "fragment_gap_runs"} <= listed
    assert all(callable(getattr(jobs, name)) for name in listed)


def test_runs_a_job_to_parquet(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    out = str(scratch / "report.parquet")
    assert cli.main(["run", "coverage_report", root, "--out", out]) == 0
    written = {tuple(r) for r in spark.read.parquet(out).collect()}
    assert written == {tuple(r) for r in jobs.coverage_report(spark, root).collect()}
