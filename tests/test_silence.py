"""Silent stations: the alerts of any cut into batches, with stops and repeats, equal those of the whole table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loomstat.sources import keyed_table, tables
from loomstat.streaming.silence import SILENT_STATIONS_SQL, read_alerts, stream_silent_stations
from tests.conftest import assert_same_rows, duck_for, sf_dir
from tests.test_streaming import land, run_twice, split_files


def _want(folder):
    rows = duck_for(sf_dir(folder)).execute(SILENT_STATIONS_SQL).fetchall()
    assert rows
    return rows


@pytest.mark.parametrize("folder, max_files", [("odd", 1), ("sf0.001", None)])
def test_alerts_survive_a_restart(spark, scratch, folder, max_files):
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    run_twice(spark, scratch, tables.readings(spark, sf_dir(folder)), [F.col("received_at")],
              lambda landing: stream_silent_stations(spark, landing, checkpoint, out, max_files=max_files))
    assert_same_rows(read_alerts(spark, out).collect(), _want(folder))


def test_a_batch_that_stopped_half_way_is_run_again(spark, scratch, monkeypatch):
    files = split_files(tables.readings(spark, sf_dir("sf0.001")), [F.col("received_at")], scratch, "in")
    landing, out, checkpoint = (os.path.join(scratch, name) for name in ("landing", "out", "checkpoint"))
    land(files, landing, 1_000_000)
    write = keyed_table.write_version

    def stops(session, path, number, df):
        if number == 3 and path.endswith("stations"):
            raise RuntimeError("stopped between the alerts and the stations")
        write(session, path, number, df)

    monkeypatch.setattr(keyed_table, "write_version", stops)
    with pytest.raises(Exception, match="stopped between"):
        stream_silent_stations(spark, landing, checkpoint, out, max_files=1)
    monkeypatch.undo()
    stream_silent_stations(spark, landing, checkpoint, out, max_files=1)
    assert_same_rows(read_alerts(spark, out).collect(), _want("sf0.001"))
