"""Merging uploads: any cut into merges, repeats and stops give one table. All lines are made up for the tests."""

from __future__ import annotations

import os

import pytest

from loomstat.plans import uploads
from loomstat.sources import keyed_table, tables
from tests.conftest import assert_same_rows, sf_dir


@pytest.fixture(scope="module")
def tables_in(spark):
    return tables.reading_lines(spark, sf_dir("sf0.001")), tables.readings(spark, sf_dir("sf0.001"))


def test_batches_and_repeats_give_the_same_table(spark, scratch, tables_in):
    lines, readings = tables_in
    whole = uploads.merge_uploads(spark, lines, readings, os.path.join(scratch, "whole"))
    cut = os.path.join(scratch, "cut")
    half = lines.where(lines.line_id <= lines.agg({"line_id": "avg"}).first()[0])
    uploads.merge_uploads(spark, half, readings, cut, max_files=1)  # ends inside a file
    got = uploads.merge_uploads(spark, lines, readings, cut, max_files=2)
    assert_same_rows(got.collect(), whole.collect())
    before = keyed_table.committed_versions(spark, cut)
    assert_same_rows(uploads.merge_uploads(spark, lines, readings, cut).collect(), whole.collect())
    assert keyed_table.committed_versions(spark, cut) == before


def test_a_stopped_merge_is_done_again(spark, scratch, tables_in, monkeypatch):
    lines, readings = tables_in
    target = os.path.join(scratch, "table")
    write = keyed_table.write_version

    def stops(session, path, number, df):
        if path.endswith("uploads"):
            raise RuntimeError("stopped before the files were on record")
        write(session, path, number, df)

    monkeypatch.setattr(keyed_table, "write_version", stops)
    with pytest.raises(RuntimeError):
        uploads.merge_uploads(spark, lines, readings, target)
    monkeypatch.undo()
    got = uploads.merge_uploads(spark, lines, readings, target)
    assert_same_rows(got.collect(), uploads.merge_lines(uploads.unmerged_table(readings), lines).collect())
    set_aside = keyed_table.read_all(spark, f"{target}/quarantine")
    assert set_aside.count() == uploads.quarantined_lines(lines).count() > 0
