"""The command-line runner: job listing, a batch run with parameters and a streaming run."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from loomstat import cli
from loomstat.session import scale_conf
from loomstat.sources import keyed_table, tables
from tests.conftest import sf_dir


@pytest.fixture(autouse=True)
def restore_settings(spark):
    """The runner sizes shuffles for its input; put the test session's settings back."""
    keys = list(scale_conf(0))
    saved = {k: spark.conf.get(k, None) for k in keys}
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_every_job_is_listed(spark):
    jobs = cli.jobs()
    assert {"word_count", "capital_avg", "country_city_avg", "recommend_top_movies"} <= set(jobs)
    assert all(cli.describe(name, fn) for name, fn in jobs.items())


def test_run_writes_the_job_output(spark, scratch, capsys):
    out = os.path.join(scratch, "cities")
    cli.main(["run", "country_city_avg", "--data", sf_dir("sf0.001"), "--out", out,
              "--param", "country=Nordavia", "--show", "2"])
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert "avg_temp" in capsys.readouterr().out


def test_stream_runs_once_over_landed_files(spark, scratch):
    staged = os.path.join(scratch, "staged")
    tables.record_lines(spark, sf_dir("sf0.001")).coalesce(1).write.parquet(staged)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for f in glob.glob(os.path.join(staged, "part-*.parquet")):
        shutil.copy(f, landing)
    out = os.path.join(scratch, "out")
    cli.main(["stream", "field_value_count", "--landing", landing, "--checkpoint", os.path.join(scratch, "ck"),
              "--out", out])
    assert glob.glob(os.path.join(out, "batch_id=*"))


def test_upload_files_are_merged(spark, scratch, capsys):
    """Made-up uploads: the file written later corrects the earlier one."""
    path, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(path)
    header = "Region,Country,State,City,Month,Day,Year,AvgTemperature\n"
    for k, rows in enumerate(["Asia,Xland,,Port,1,2,2031,50\nAsia,Xland,,Port,1,3,2031,n/a\n", " Asia,XLAND ,,port,1,2,2031,51.5\n"]):
        with open(os.path.join(path, f"{k}.csv"), "w") as f:
            f.write(header + rows)
        os.utime(os.path.join(path, f"{k}.csv"), (1e9 + k, 1e9 + k))
    cli.main(["run", "merge_uploads", "--data", sf_dir("sf0.001"), "--out", out, "--param", f"uploads={path}", "--show", "5"])
    assert "added" in capsys.readouterr().out
    row = keyed_table.read_current(spark, out).where("country_key = 'xland'").collect()
    assert [(r.city_key, r.avg_temperature, r.country, r.stored_temperature) for r in row] == [("port", 51.5, "XLAND", None)]
    assert [(r.line_no, r.reason) for r in keyed_table.read_all(spark, f"{out}/quarantine").collect()] == [(3, "bad_number")]
