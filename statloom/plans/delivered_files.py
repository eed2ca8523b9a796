"""Profiling of the raw input files of all datasets, before any schema is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.file_profile import overlong_records, profile_columns
from statloom.operators.shaping import union_all
from statloom.plans.bookings.data import BOOKING_FILES
from statloom.plans.customers.data import CAMPAIGN_FILES
from statloom.plans.houses.data import HOUSE_FILES
from statloom.sources.delimited import split_files
from statloom.sources.scratch import stash
from statloom.sources.store import ResultStore

_FILE_KEY_COLUMNS = ["table_name", "file_name"]


def delivered_file_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report the inferred type, missing values and statistics per file and column. Quarantine overlong records."""
    file_sources = (HOUSE_FILES, BOOKING_FILES, CAMPAIGN_FILES)
    record_dfs = [
        split_files(
            file_source.read(spark, source), file_source.sep, together=True
        ).withColumn("table_name", F.lit(file_source.name))
        for file_source in file_sources
    ]
    ResultStore(spark, output).write(
        "overlong_records", overlong_records(union_all(record_dfs), _FILE_KEY_COLUMNS)
    )
    # Each table has its own partitioning by file, so profile the tables in separate tasks.
    return union_all(
        [
            stash(profile_columns(df, ["file_name"])).select(
                F.lit(file_source.name).alias("table_name"), "*"
            )
            for file_source, df in zip(file_sources, record_dfs)
        ]
    )


JOBS = (delivered_file_profile,)
