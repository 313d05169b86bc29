"""Run one job from the command line.

    python -m loomstat list
    python -m loomstat run word_count --data /path/to/tables --out /path/to/output
    python -m loomstat run country_city_avg --data DIR --param country=Jordan --show 20
    python -m loomstat stream word_count --landing DIR --checkpoint DIR --out DIR

``--data`` is a folder holding one Parquet table per name (``readings.parquet``, ...). The jobs
``text_report`` and ``climate_report`` read plain text and comma-separated files instead.
With ``--out`` the job writes its result in its own output format; ``--show`` prints rows.
``stream`` runs a streaming job over the Parquet files landing in ``--landing``: once over
everything that has landed (default) or continuously with ``--continuous``.
"""

from __future__ import annotations

import argparse
import ast
import inspect

from loomstat.plans import (
    breaks, bulletins, capitals, climate, forecasts, habits, ingest, places, quality, ratings, recommend, recommender_report, records,
    reports, search, text, uploads, zones,
)
from loomstat.session import build_session, scale_conf
from loomstat.sources import tables
from loomstat.streaming import jobs as stream_jobs
from loomstat.streaming import silence

MODULES = (climate, capitals, text, records, ingest, quality, places, ratings, recommend, reports, uploads,
           zones, recommender_report, habits, bulletins, breaks, forecasts, search)


def jobs() -> dict:
    """Every ``<name>_job`` function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


STREAMS = ("word_count", "field_value_count", "region_min_max", "capital_avg", "movie_rating_stats",
           "observation_ingest", "daily_region_avg_late", "silent_stations")


def run_stream(spark, name: str, landing: str, checkpoint: str, out: str, data: str | None, continuous: bool,
               max_files: int | None = None):
    """Start streaming job ``name``; returns what the job returns (a sink, paths or a query)."""
    once = not continuous
    if name == "capital_avg":
        if not data:
            raise SystemExit("capital_avg needs --data holding capitals.parquet")
        return stream_jobs.stream_capital_avg(spark, landing, tables.capitals(spark, data), checkpoint, out,
                                              max_files=max_files, available_now=once)
    if name == "observation_ingest":
        return stream_jobs.stream_observation_ingest(spark, landing, checkpoint, out, f"{out.rstrip('/')}_quarantine",
                                                     max_files=max_files, available_now=once)
    if name == "silent_stations":
        return silence.stream_silent_stations(spark, landing, checkpoint, out, max_files=max_files, available_now=once)
    return getattr(stream_jobs, f"stream_{name}")(spark, landing, checkpoint, out, max_files=max_files, available_now=once)


def describe(name: str, job) -> str:
    """First docstring line of the job's DataFrame function (or of the job itself)."""
    pure = getattr(inspect.getmodule(job), name, None)
    same_module = callable(pure) and getattr(pure, "__module__", None) == job.__module__
    doc = inspect.getdoc(pure) if same_module else None
    doc = doc or inspect.getdoc(job) or ""
    return doc.splitlines()[0] if doc else ""


def input_bytes(spark, path: str) -> int:
    """Total size of the files under ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def _value(text_value: str):
    try:
        return ast.literal_eval(text_value)
    except (ValueError, SyntaxError):
        return text_value


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="loomstat")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out")
    run.add_argument("--param", action="append", default=[], help="name=value, e.g. k=5 or words=('a','b')")
    run.add_argument("--show", type=int, default=0)
    run.add_argument("--master")
    stream = sub.add_parser("stream")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--data", help="folder of stored tables (capitals for capital_avg)")
    stream.add_argument("--continuous", action="store_true")
    stream.add_argument("--max-files", type=int, help="files per micro-batch (default: all that have landed)")
    stream.add_argument("--master")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:32s} {describe(name, fn)}")
        return
    if args.command == "stream":
        spark = build_session(master=args.master)
        result = run_stream(spark, args.job, args.landing, args.checkpoint, args.out, args.data, args.continuous,
                            args.max_files)
        if args.continuous and hasattr(result, "awaitTermination"):
            result.awaitTermination()
        elif args.continuous:
            spark.streams.awaitAnyTermination()
        return
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)
    # size the shuffles from the input: ~128 MB per reducer, at least 200 partitions
    for key, value in scale_conf(input_bytes(spark, args.data)).items():
        spark.conf.set(key, value)
    df = registry[args.job](spark, args.data, args.out, **{k: _value(v) for k, v in params.items()})
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
