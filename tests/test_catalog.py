"""The job catalog names every job once, and the command line runs one."""

from __future__ import annotations

from tickline.__main__ import main
from tickline.plans.catalog import JOBS


def test_catalog_lists_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(JOBS)
    assert all(": " in line and line.split(": ", 1)[1] for line in lines)


def test_run_writes_a_result(spark, small_tables, scratch):
    out = f"{scratch}/board"
    assert main(["run", "latest_quote_board", small_tables, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["latest_quote_board"](spark, small_tables).count()


def test_unknown_job(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2
