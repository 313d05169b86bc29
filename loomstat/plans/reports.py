"""Whole reports straight from text and comma-separated files.

Each report reads its files once per part with a fixed schema and needs no stored tables.
``python -m loomstat run text_report --data FOLDER_OR_FILE --out DIR`` starts one from the
command line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.plans import capitals as cap
from loomstat.plans import climate, text
from loomstat.sources.sinks import write_lines, write_tsv
from loomstat.sources.text_files import read_capitals, read_lines, read_observations


def _labelled(parts: dict[str, DataFrame]) -> DataFrame:
    """The rows of all parts, each with its part's name in ``report``."""
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("report"), "*") for name, df in parts.items()])


def text_report_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Characters, words, keywords and top bigrams of the plain text files in ``data_dir``: report, term, n.

    With ``out`` every part becomes a folder of 'term<TAB>n' lines there.
    """
    lines = read_lines(spark, data_dir)
    parts = {
        "characters": text.char_count(lines).select(F.col("ch").alias("term"), "n"),
        "words": text.word_count(lines).select(F.col("word").alias("term"), "n"),
        "keywords": text.keyword_count_folded(lines).select(F.col("word").alias("term"), "n"),
        "bigrams": text.top_bigrams(lines).select(F.concat_ws(" ", "w1", "w2").alias("term"), "n"),
    }
    for name, df in parts.items() if out else ():
        write_lines(df, f"{out}/{name}")
    return _labelled(parts)


def climate_report_job(spark: SparkSession, data_dir: str, out: str | None = None, region: str = "Africa",
                       country: str = "Nordavia", year: int = 2012) -> DataFrame:
    """Mean temperatures per region, year, city and capital: report, name, country, avg_temp.

    Reads comma-separated files with a header line: ``data_dir``/readings (Region, Country,
    State, City, Month, Day, Year, AvgTemperature) and ``data_dir``/capitals (country,
    capital). With ``out`` every part becomes one headerless tab-separated file in a folder there.
    """
    readings, capitals = read_observations(spark, f"{data_dir}/readings"), read_capitals(spark, f"{data_dir}/capitals")

    def means(df: DataFrame, name: str, place: str | None = None) -> DataFrame:
        country_name = F.col(place) if place else F.lit(None).cast("string")
        return df.select(F.col(name).cast("string").alias("name"), country_name.alias("country"), "avg_temp")

    parts = {
        "region": means(climate.region_avg(readings), "region"),
        "year": means(climate.region_yearly_avg(readings, region), "year"),
        "city": means(climate.country_city_avg(readings, country), "city"),
        "capital": means(cap.capital_avg(readings, capitals), "capital", "country"),
        "capital_since": means(cap.capital_avg(readings, capitals, "broadcast", since_year=year), "capital", "country"),
    }
    for name, df in parts.items() if out else ():
        write_tsv(df, f"{out}/{name}")
    return _labelled(parts)
