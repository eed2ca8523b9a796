"""Bulk ingestion of xlsx workbooks. Tasks decode cells into strings, which Spark then cleans and casts."""

from __future__ import annotations

import io
import json
import logging
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.frames import quote_columns, collect_at_most
from statloom.functions.dates import from_serial_days, parse_timestamp
from statloom.functions.labels import null_if_token
from statloom.functions.numbers import to_numeric
from statloom.operators.joins import broadcast_if_small
from statloom.runtime import run_concurrently, limit, materialize, spread, task_count
from statloom.sources.delimited import write_csv
from statloom.sources.files import opens_directly
from statloom.sources.scratch import TempFolder
from statloom.sources.store import ResultStore
from statloom.sources.workbook_source import (
    METADATA_FIELDS,
    SheetDecoder,
    WorkbookSource,
    read_headers,
    list_sheet_numbers,
)

logger = logging.getLogger(__name__)

_BYTES_PER_TASK = 4 * 1024 * 1024
_HEADERS_SCHEMA = pa.schema([("position", pa.int32()), ("heading", pa.string())])


def read_sheet_rows(
    workbooks: DataFrame,
    columns: Sequence[str],
    max_rows_per_sheet: int | None = None,
    scratch: TempFolder | None = None,
) -> DataFrame:
    """Read all sheets of ``workbooks``, a batch or streaming DataFrame of ``file_name`` (unique) and ``content``.

    Each row has source metadata (``file_name``, ``sheet_no``, ``sheet_name``, ``row_no``) and the requested
    ``columns`` as strings, matched against the sheet's header row. A corrupt workbook produces one row with
    ``error`` set and no data, even from its valid sheets. A sheet that exceeds ``max_rows_per_sheet`` also ends
    with an error row; use ``row_status`` to distinguish the row types.

    Workbooks larger than ``spark.statloom.workbookBytes`` are split by sheet, and files are read directly from
    storage when ``path`` and ``length`` are provided. Decoded rows are staged in ``scratch``, and rows from corrupt
    files are then filtered out. A stream cannot retract rows, so in streaming mode each task buffers a workbook's
    rows until it is fully decoded.
    """
    decoder = SheetDecoder(tuple(columns), max_rows_per_sheet)
    if workbooks.isStreaming:
        # Decoding costs far more than the shuffle, and a micro-batch often has too few files to use all cores.
        df = _decode_sheets(
            workbooks.repartition(task_count(workbooks.sparkSession)),
            decoder,
            F.lit(None),
        )
    else:
        decoded = _read_from_paths(workbooks, decoder) or _read_from_content(
            workbooks.select("file_name", "content"), decoder
        )
        df = drop_corrupt_file_rows(
            (scratch or TempFolder(workbooks.sparkSession)).stash(decoded)
        )
    return df.withColumns(
        {
            name: null_if_token(name)
            for name in df.columns
            if name not in METADATA_FIELDS
        }
    )


def drop_corrupt_file_rows(df: DataFrame) -> DataFrame:
    """Replace each corrupt file's rows with a single error row. Expects persisted ``WorkbookSource`` output."""
    errors_df = materialize(
        unreadable_workbooks(df).groupBy("file_name").agg(F.min("error").alias("error"))
    )
    valid_df = df.join(
        broadcast_if_small(errors_df.select("file_name")), "file_name", "anti"
    )
    return valid_df.unionByName(errors_df, allowMissingColumns=True)


def _read_from_paths(workbooks: DataFrame, decoder: SheetDecoder) -> DataFrame | None:
    if not {"path", "length"} <= set(workbooks.columns):
        return None
    files = sorted(workbooks.select("file_name", "path", "length").collect())
    spark = workbooks.sparkSession
    if not files or not opens_directly(files[0].path):
        return None
    spark.dataSource.register(WorkbookSource)
    options = {
        "files": files,
        "columns": decoder.columns,
        "maxRowsPerSheet": decoder.max_rows,
    }
    reader = spark.read.options(
        **{name: json.dumps(value) for name, value in options.items()}
    )
    return reader.load(
        format=WorkbookSource.name(), workbookBytes=limit(spark, "workbookBytes")
    )


def _read_from_content(files_df: DataFrame, decoder: SheetDecoder) -> DataFrame:
    spark = files_df.sparkSession
    size = F.octet_length("content")
    threshold_bytes = limit(spark, "workbookBytes")
    large_df = files_df.where(size > threshold_bytes)
    if not (large_bytes := large_df.agg(F.sum(size)).first()[0]):
        return _decode_sheets(spread(files_df), decoder, F.lit(None))
    sheet_numbers_udf = F.udf(
        lambda content: list_sheet_numbers(io.BytesIO(content)), "array<int>"
    )
    num_partitions = task_count(spark) + large_bytes // _BYTES_PER_TASK
    sheets_df = large_df.withColumn(
        "sheet_no", F.explode(sheet_numbers_udf("content"))
    ).repartition(num_partitions)
    small_df = spread(files_df.where(F.zeroifnull(size) <= threshold_bytes))
    return _decode_sheets(small_df, decoder, F.lit(None)).union(
        _decode_sheets(sheets_df, decoder, F.col("sheet_no"))
    )


def _decode_sheets(
    files_df: DataFrame, decoder: SheetDecoder, sheet_no_col: Column
) -> DataFrame:
    """Decode the given sheet of each file, or all of its sheets where ``sheet_no_col`` is null."""
    buffered = files_df.isStreaming

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content, sheet_no in zip(*batch.columns):
                yield from decoder.batches(
                    file_name.as_py(),
                    content.as_py() or b"",
                    sheet_no.as_py(),
                    buffered,
                )

    return files_df.select("file_name", "content", sheet_no_col.cast("int")).mapInArrow(
        decode, decoder.schema
    )


def row_status() -> Column:
    """Classify each ``read_sheet_rows`` row as data (``merged``) or an error (``unreadable`` or ``truncated``)."""
    return (
        F.when(F.isnull("error"), "merged")
        .when(F.isnull("sheet_no"), "unreadable")
        .otherwise("truncated")
    )


def filter_data_rows(df: DataFrame) -> DataFrame:
    """Return only the data rows from ``read_sheet_rows`` output."""
    return df.where("error IS NULL").drop("error")


def unreadable_workbooks(df: DataFrame) -> DataFrame:
    """Return the corrupt workbooks reported in ``read_sheet_rows`` output, with their errors."""
    return df.where(row_status() == "unreadable").select("file_name", "error")


def truncated_sheets(df: DataFrame) -> DataFrame:
    """Return the truncated sheets in ``read_sheet_rows`` output, with the retained row count as ``rows_taken``."""
    truncated_df = df.where(row_status() == "truncated")
    return truncated_df.selectExpr(
        "file_name", "sheet_no", "sheet_name", "row_no AS rows_taken"
    )


def report_truncated_sheets(df: DataFrame, store: ResultStore) -> None:
    """Write the ``truncated_sheets`` table and log a warning if it is not empty."""
    if count := store.write("truncated_sheets", truncated_sheets(df)).count():
        logger.warning(
            "%d sheets were cut at the row limit; see %s",
            count,
            store.path("truncated_sheets"),
        )


def parse_cell_timestamp(text: str | Column) -> Column:
    """Parse a cell containing an Excel serial date or an ISO string into a timestamp."""
    return F.coalesce(from_serial_days(to_numeric(text)), parse_timestamp(text))


def read_sheet_headers(workbooks: DataFrame) -> DataFrame:
    """Return each distinct header (``heading``) across all readable sheets, with its leftmost ``position``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            header_positions = read_headers(content.as_py() or b"")
            yield pa.record_batch(
                [list(header_positions.values()), list(header_positions)],
                schema=_HEADERS_SCHEMA,
            )

    headers_df = spread(workbooks.select("file_name", "content")).mapInArrow(
        decode, "position int, heading string"
    )
    return headers_df.groupBy("heading").agg(F.min("position").alias("position"))


def read_workbooks(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    max_rows_per_sheet: int | None = None,
) -> DataFrame:
    """Read the xlsx files at a path or glob using ``read_sheet_rows``. Defaults to all columns found in any sheet."""
    workbooks = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("file_name", F.col("path"))
    )
    if columns is None:
        headers = collect_at_most(
            read_sheet_headers(workbooks), limit(spark, "levels"), "column headings"
        )
        columns = [
            header
            for _, header in sorted((row.position, row.heading) for row in headers)
        ]
    return read_sheet_rows(workbooks, columns, max_rows_per_sheet)


def merge_to_csv(
    workbooks: DataFrame,
    columns: Sequence[str],
    store: ResultStore,
    name: str,
    timestamp_columns: Sequence[str] = (),
    max_rows_per_sheet: int | None = None,
) -> str:
    """Merge all sheets of all workbooks into the CSV dataset ``name`` and return its directory.

    Cell values are written as is, except that ``timestamp_columns`` are converted to ISO format. Corrupt
    workbooks are recorded in the ``unreadable_workbooks`` table, and truncated sheets in ``truncated_sheets``.
    """
    with TempFolder(store.spark) as scratch, store.publishing(name) as output_dir:
        df = read_sheet_rows(workbooks, columns, max_rows_per_sheet, scratch)
        merged_df = filter_data_rows(df).withColumns(
            {
                column: parse_cell_timestamp(column).cast("string")
                for column in timestamp_columns
            }
        )
        outputs = {
            "merged": lambda: write_csv(
                merged_df.select(quote_columns(columns)), output_dir
            ),
            "unreadable": lambda: store.write(
                "unreadable_workbooks", unreadable_workbooks(df)
            ),
            "truncated": lambda: report_truncated_sheets(df, store),
        }
        run_concurrently(store.spark, outputs)
    return output_dir
