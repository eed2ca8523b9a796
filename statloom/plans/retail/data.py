"""Invoice lines table definition and column roles. No job deduplicates the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.functions.numbers import to_numeric
from statloom.operators.shaping import preview
from statloom.runtime import spread
from statloom.sources.delimited import read_csv
from statloom.sources.single_file import write_single_csv
from statloom.sources.store import ResultStore
from statloom.sources.tables import Table
from statloom.studies import ComparisonStudy

INVOICE_LINES = Table(
    "invoice_lines",
    """
    invoice string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz,
    price string, customer_id bigint, country string
    """,
)

RESPONSES = ("quantity", "price")
COUNTRY_STUDY = ComparisonStudy(
    RESPONSES, "country", moment="invoice_date", item="stock_code", plotted=("price",)
)


def typed_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the invoice lines, parse the manually entered price (null if invalid) and add ``year_month``."""
    return COUNTRY_STUDY.typed(INVOICE_LINES.read(spark, source))


def invoice_line_typing(spark: SparkSession, source: str) -> DataFrame:
    """Return typed invoice lines for analysis. Rows with a non-numeric price are kept with a null price."""
    return typed_lines(spark, source).select(
        "invoice", "stock_code", "quantity", "price", "year_month", "country"
    )


def invoice_preview(spark: SparkSession, source: str) -> DataFrame:
    """Preview the five earliest invoice lines."""
    return preview(INVOICE_LINES.read(spark, source), order_by=["invoice_date"])


def large_invoice_csv_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all invoice lines to a single CSV file, then load it in byte-range splits into ``typed_lines``."""
    return _round_trip_single_file(spark, source, output, ".csv")


def compressed_invoice_csv_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export all invoice lines to a single gzipped CSV file, then load it in parallel into ``typed_lines``."""
    return _round_trip_single_file(spark, source, output, ".csv.gz")


def _round_trip_single_file(
    spark: SparkSession, source: str, output: str | None, suffix: str
) -> DataFrame:
    store = ResultStore(spark, output)
    with store.publishing(INVOICE_LINES.csv_name) as export_dir:
        path = f"{export_dir}/{INVOICE_LINES.name}{suffix}"
        write_single_csv(spread(INVOICE_LINES.read(spark, source)), path)
    lines = read_csv(spark, path, INVOICE_LINES.schema, store=store)
    return store.write("typed_lines", lines.withColumn("price", to_numeric("price")))


JOBS = (
    invoice_line_typing,
    invoice_preview,
    large_invoice_csv_load,
    compressed_invoice_csv_load,
)
