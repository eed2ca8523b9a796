"""Reading and writing CSV and TSV files.

``read_csv`` and ``write_csv`` handle datasets whose files share one header. ``parse_files`` and
``load_files`` handle inputs in which each file has its own header, which Spark's CSV reader does not
support because it matches columns by position.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from statloom.frames import quote_columns, col, literal_array, quote_column
from statloom.functions.dates import parse_date, parse_timestamp
from statloom.functions.labels import NULL_TOKENS, null_if_token
from statloom.functions.numbers import to_integer, to_numeric, to_whole_number
from statloom.operators.joins import broadcast_if_small
from statloom.runtime import spread, task_count
from statloom.sources.fields import checked_fields
from statloom.sources.files import HadoopFileSystem, escape_glob
from statloom.sources.quoting import Dialect
from statloom.sources.ranges import FileSplits
from statloom.sources.schema import require_columns
from statloom.sources.scratch import TempFolder, stash
from statloom.sources.store import ResultStore

logger = logging.getLogger(__name__)

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")
TOO_MANY_FIELDS = "more fields than the header"
# A large input file is read as one row per chunk, each holding the header and some records. This column is the number
# of the chunk's first record, or 0 for the chunk at the start of the file.
FIRST_RECORD = "first_record"
# Flag column: whether ``split_files`` placed all records from this record's file in a single partition.
BATCH_PARSED = "_together"

# Quotes are escaped by doubling them, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size because Spark's reader cannot split a file with multiline fields.
_RECORDS_PER_FILE = 1_000_000

_LARGE_FILE_BYTES = 4 * 1024 * 1024
_BYTES_PER_TASK = 32 * 1024 * 1024
# A task that groups fields needs about 20x its input size in memory. Once the task count is capped, tasks spill.
_BYTES_PER_GROUPING_TASK = 2 * 1024 * 1024
_MOST_TASKS = 100_000
_AS_WRITTEN = "_as_written"
_OUTCOME = "load_outcome"
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a new folder of CSV files with headers, in a format whose text round-trips through ``read_csv``."""
    df.write.options(sep=sep, maxRecordsPerFile=_RECORDS_PER_FILE, **_CSV_OPTIONS).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = ",",
    null_tokens: Sequence[str] = NULL_TOKENS,
    store: ResultStore | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header.

    With ``schema``, columns are selected by name, and values that cannot be cast become null. Without
    one, an extra pass infers which columns hold only integers or only numbers.

    Missing trailing fields are null. Records with more fields than the header are dropped, saved to the
    ``rejected_records`` table of ``store`` (by default a new store in the shared folder), and reported in a warning.

    Large files are read in parallel byte ranges, even if they are compressed or have multiline quoted fields; see
    ``statloom.sources.ranges``. A prescan finds the files and ranges that may contain records to reject.
    """
    ranges = FileSplits.find(spark, path, Dialect(sep), unpack=True)
    files = _prescan_files(spark, ranges.others if ranges else [path], sep)
    maybe_multiline = bool(ranges) or any(file.tangled for file in files)
    has_multiline_header = (
        maybe_multiline and spark.read.text(path).first().value.count('"') % 2 == 1
    )
    raw_df = spark.read.options(
        sep=sep, multiLine=has_multiline_header, **_CSV_OPTIONS
    ).csv(path)
    if names := raw_df.columns:
        suspect_files = [
            file for file in files if file.tangled or file.separators >= len(names)
        ]
        suspect_ranges = ranges and ranges.wider_than(len(names))
        if suspect_files or (suspect_ranges and suspect_ranges.tasks):
            records = _read_validated_records(
                spark, suspect_files, suspect_ranges, names, sep
            )
            _report_rejected_records(records, store or ResultStore(spark))
        raw_df = (
            _read_validated_records(spark, files, ranges, names, sep)
            .where("_fits")
            .select(quote_columns(names))
        )
    return _apply_schema(raw_df, path, schema, null_tokens)


def read_csv_unchecked(
    spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ","
) -> DataFrame:
    """Read the output of ``write_csv``, skipping the record validation in ``read_csv``."""
    raw_df = spark.read.options(
        sep=sep, multiLine=True, enforceSchema=False, **_CSV_OPTIONS
    ).csv(path)
    return _apply_schema(raw_df, path, schema, NULL_TOKENS)


def read_tsv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read tab-separated text with ``read_csv``, regardless of the file extension."""
    return read_csv(spark, path, schema, sep="\t")


def _count_occurrences(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))


def _prescan_files(spark: SparkSession, paths: list[str], sep: str) -> list[Row]:
    """Return, per file, whether it has multiline quoted fields (``tangled``) and its max ``separators`` per line."""
    line = F.col("value")
    is_multiline = F.bool_or(_count_occurrences(line, '"') % 2 == 1)
    max_separators = F.max(_count_occurrences(line, sep))
    agg_exprs = is_multiline.alias("tangled"), max_separators.alias("separators")
    return (
        sorted(
            spark.read.text(paths)
            .groupBy("_metadata.file_path")
            .agg(*agg_exprs)
            .collect()
        )
        if paths
        else []
    )


def _read_validated_records(
    spark: SparkSession,
    files: list[Row],
    ranges: FileSplits | None,
    names: list[str],
    sep: str,
) -> DataFrame:
    """Read records as string fields, with their source ``_file`` and ``_fits``, false if they have too many fields."""
    dfs = [_read_whole_file_records(spark, files, names, sep)] if files else []
    if ranges:
        schema = StructType(
            [StructField(name, StringType()) for name in [*names, _AS_WRITTEN, "_file"]]
        )
        dfs.append(
            ranges.read(
                partial(checked_fields, names=names, sep=sep),
                schema.add("_fits", "boolean"),
            )
        )
    return reduce(DataFrame.union, dfs)


def _read_whole_file_records(
    spark: SparkSession, files: list[Row], names: list[str], sep: str
) -> DataFrame:
    # Disable column pruning so that Spark keeps the raw text of records with too many or too few fields.
    options = {
        "columnNameOfCorruptRecord": _AS_WRITTEN,
        "columnPruning": False,
        "enforceSchema": False,
        **_CSV_OPTIONS,
    }
    schema = StructType(
        [StructField(name, StringType()) for name in [*names, _AS_WRITTEN]]
    )
    dfs = []
    for is_multiline in sorted({file.tangled for file in files}):
        paths = [
            escape_glob(unquote(file.file_path))
            for file in files
            if file.tangled == is_multiline
        ]
        raw_df = spark.read.options(sep=sep, multiLine=is_multiline, **options).csv(
            paths, schema
        )
        dfs.append(raw_df.withColumn("_file", F.col("_metadata.file_path")))
    record = F.btrim(F.col(_AS_WRITTEN), F.lit("\r\n"))
    # Spark disallows reading only the corrupt record column, so well-formed records fall back to their first field.
    fields = F.coalesce(_fields(record, sep), F.array(col(names[0])))
    return reduce(DataFrame.union, dfs).withColumns(
        {_AS_WRITTEN: record, "_fits": F.size(fields) <= len(names)}
    )


def _report_rejected_records(records: DataFrame, store: ResultStore) -> None:
    rejected_df = records.where("NOT _fits").select(
        F.col("_file").alias("file_name"),
        F.lit(TOO_MANY_FIELDS).alias("reject_reason"),
        F.col(_AS_WRITTEN).alias("record"),
    )
    if count := store.write("rejected_records", rejected_df).count():
        logger.warning(
            "%d records have %s; see %s",
            count,
            TOO_MANY_FIELDS,
            store.path("rejected_records"),
        )


def _apply_schema(
    raw_df: DataFrame, path: str, schema: StructType | None, null_tokens: Sequence[str]
) -> DataFrame:
    if schema is not None:
        require_columns(raw_df, schema.names, f"the schema of {path}")
    names = raw_df.columns if schema is None else schema.names
    text_df = raw_df.select([null_if_token(name, null_tokens) for name in names]).toDF(
        *names
    )
    if schema is None and names:
        type_ranks = text_df.agg(
            *[F.max(infer_type_rank(col(name))) for name in names]
        ).first()
        type_names = [
            INFERRED_TYPES[1 if rank is None else rank] for rank in type_ranks
        ]
        schema = StructType(
            [
                StructField(name, DataType.fromDDL(type_name))
                for name, type_name in zip(names, type_names)
            ]
        )
    return text_df.select(
        [_coerce(col(field.name), field.dataType) for field in schema or ()]
    ).toDF(*names)


def infer_type_rank(text: Column) -> Column:
    """Return the index of the narrowest of ``INFERRED_TYPES`` that ``text`` strictly parses as, or null for null."""
    is_integer = to_integer(text).isNotNull()
    is_number = to_numeric(text, padded=False).isNotNull()
    return F.when(is_integer, 0).when(is_number, 1).when(text.isNotNull(), 2)


def _coerce(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` leniently, accepting padding and notations like ``12.0`` for an integer."""
    if isinstance(data_type, IntegralType):
        return to_whole_number(text, data_type)
    return _make_strict_parser(data_type)(
        F.trim(text) if isinstance(data_type, FractionalType) else text
    )


def _make_strict_parser(
    data_type: DataType, day_first: bool = False
) -> Callable[[Column], Column]:
    """Return a parser that converts text to ``data_type``, or to null if it does not match the type's exact format."""
    if isinstance(data_type, IntegralType):
        return lambda text: to_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return lambda text: to_numeric(text, padded=False)
    if isinstance(data_type, DateType):
        return lambda text: parse_date(text, day_first)
    if isinstance(data_type, TimestampNTZType):
        return lambda text: parse_timestamp(text)
    return lambda text: text.try_cast(data_type)


def parse_files(
    files: DataFrame, schema: StructType, sep: str = ",", day_first: bool = False
) -> DataFrame:
    """Parse files, given as ``file_name`` and ``content`` columns, into one typed row per record.

    Columns are matched by exact name against each file's header. Unknown columns are ignored, and missing
    columns, missing trailing fields and ``NULL_TOKENS`` are null. A record with more fields than the header,
    or with a value that fails to parse, gets a ``reject_reason`` and keeps its raw text in ``record``.
    ``record_no`` is the 1-based position in the file, and ``day_first`` selects day-first date parsing. Other
    columns of ``files`` are passed through.
    """
    return _parse_records(files, schema, day_first, partial(split_files, sep=sep))


def _parse_records(
    files: DataFrame,
    schema: StructType,
    day_first: bool,
    split_fn: Callable[..., DataFrame],
) -> DataFrame:
    names_by_type: dict[DataType, list[str]] = {}
    for field in schema:
        names_by_type.setdefault(field.dataType, []).append(field.name)

    # Parse all columns of the same type as one array. One expression per column would generate more
    # code than the JVM will JIT-compile.
    text_arrays = {}
    value_arrays = {}
    invalid_flags = []
    select_exprs = {}
    for type_index, (data_type, names) in enumerate(names_by_type.items()):
        text_col, value_col = f"_texts_{type_index}", f"_values_{type_index}"
        text_arrays[text_col] = F.transform(
            F.col("_at")[type_index], lambda position: F.get("_fields", position)
        )
        # Null tokens already parse to null for every other type, so only string columns need an explicit check.
        parse = (
            (lambda raw: null_if_token(raw))
            if data_type == StringType()
            else _make_strict_parser(data_type, day_first)
        )
        value_arrays[value_col] = F.transform(text_col, parse)
        invalid_flags.append(
            F.zip_with(
                text_col,
                value_col,
                lambda raw, typed: typed.isNull() & ~raw.isin(*NULL_TOKENS),
            )
        )
        select_exprs.update(
            {
                name: f"{value_col}[{index}] AS {quote_column(name)}"
                for index, name in enumerate(names)
            }
        )

    invalid_columns = F.zip_with(
        F.concat(*invalid_flags),
        literal_array(select_exprs),
        lambda is_invalid, name: F.when(is_invalid, name),
    )
    reject_reason = F.when(F.size("_fields") > F.col("_width"), TOO_MANY_FIELDS).when(
        F.array_contains(F.concat(*invalid_flags), True),
        F.concat(F.lit("bad value in "), F.array_join(invalid_columns, ", ")),
    )

    def get_header_positions(names: list[str]) -> Column:
        return F.transform(
            literal_array(names),
            lambda name: F.array_position("_header", name).cast("int") - 1,
        )

    return (
        split_fn(files, _at=F.array(*map(get_header_positions, names_by_type.values())))
        .where("record_no > 0")
        .withColumns(text_arrays)
        .withColumns(value_arrays)
        .withColumn("reject_reason", reject_reason)
        .selectExpr(
            *quote_columns(_get_metadata_columns(files)),
            "record_no",
            *[select_exprs[name] for name in schema.names],
            "reject_reason",
            "nvl2(reject_reason, record, NULL) AS record",
        )
    )


def split_files(
    files: DataFrame, sep: str, together: bool = False, **of_header: Column
) -> DataFrame:
    """Explode each file's ``content`` into one row per ``record``, with ``_fields`` and ``record_no`` (0 = header).

    Each row also has its file's other columns, the header's field count ``_width``, and the ``of_header`` expressions,
    which can reference the header fields as ``_header``. Records of very large files are repartitioned across tasks.

    With ``together``, the records of all other files are partitioned by ``file_name`` and flagged as ``BATCH_PARSED``,
    so grouping them by file needs no additional shuffle.
    """
    if together:
        return _split_records_by_file_name(files, sep, **of_header)
    size = F.octet_length("content")
    large_files = files.where(size > _LARGE_FILE_BYTES)
    small_files = files.where(size <= _LARGE_FILE_BYTES)
    if large_bytes := large_files.agg(F.sum(size)).first()[0]:
        tasks = max(task_count(files.sparkSession), large_bytes // _BYTES_PER_TASK)
        return _split(small_files, sep, **of_header).union(
            _split(large_files, sep, tasks, **of_header)
        )
    return _split(files, sep, **of_header)


def _split_records_by_file_name(
    files: DataFrame, sep: str, **of_header: Column
) -> DataFrame:
    # Rows that share a file name, such as the chunks of one file, must all be classified as small or large together.
    file_sizes = files.groupBy("file_name").agg(
        F.sum(F.octet_length("content")).alias("size")
    )
    size = F.col("size")
    is_large = F.col("size") > _LARGE_FILE_BYTES
    small_bytes, has_large_files = file_sizes.agg(
        F.zeroifnull(F.sum(F.when(~is_large, size))), F.bool_or(is_large)
    ).first()
    tasks = max(
        task_count(files.sparkSession),
        min(small_bytes // _BYTES_PER_GROUPING_TASK + 1, _MOST_TASKS),
    )

    def split_small_files(small_files: DataFrame) -> DataFrame:
        return _split(small_files, sep, tasks, ["file_name"], **of_header).withColumn(
            BATCH_PARSED, F.lit(True)
        )

    if not has_large_files:
        return split_small_files(files)
    large_names = broadcast_if_small(
        stash(file_sizes.where(is_large).selectExpr("file_name AS _large_name"))
    )
    small_files, large_files = (
        files.join(large_names, F.expr("file_name <=> _large_name"), how)
        for how in ("anti", "semi")
    )
    return split_small_files(small_files).unionByName(
        split_files(large_files, sep, **of_header).withColumn(
            BATCH_PARSED, F.lit(False)
        )
    )


def _split(
    files: DataFrame,
    sep: str,
    tasks: int | None = None,
    by: Sequence[str] = (),
    **of_header: Column,
) -> DataFrame:
    field_regex = _field_pattern(sep)
    other_columns = quote_columns(files.drop("content").columns)
    record_regex = (
        rf"(?!\r?\n|\z){field_regex}(?:{_escape_separator(sep)}{field_regex})*+"
    )
    content = F.regexp_replace("content", r"\A\x{FEFF}", "")
    records = (
        files.select(
            *other_columns,
            F.regexp_extract_all(content, F.lit(record_regex), 0).alias("_lines"),
        )
        .withColumn("_header", _fields(F.get("_lines", 0), sep))
        .withColumns({"_width": F.size("_header"), **of_header})
        .select(
            *other_columns,
            "_width",
            *of_header,
            F.posexplode_outer("_lines").alias("record_no", "record"),
        )
        .where("record_no IS NOT NULL")
    )
    if FIRST_RECORD in files.columns:
        record_no = F.col("record_no")
        first_record_no = F.col(FIRST_RECORD)
        records = records.where((record_no > 0) | (first_record_no == 0))
        records = records.withColumn(
            "record_no", record_no + F.greatest(first_record_no - 1, F.lit(0))
        ).drop(FIRST_RECORD)
    repartitioned_df = records.repartition(tasks, *by) if tasks else spread(records)
    return repartitioned_df.withColumn("_fields", _fields(F.col("record"), sep))


def _get_metadata_columns(files: DataFrame) -> list[str]:
    return files.drop("content", FIRST_RECORD).columns


def _escape_separator(sep: str) -> str:
    """Escape the separator in a form that Java can split on without compiling a regex for every record."""
    return sep if sep.isalnum() else "\\" + sep


def _field_pattern(sep: str) -> str:
    """Return the regex for one field: an optional quoted part, then anything up to a separator or the end of the line.

    All quantifiers are possessive, so matching takes linear time and cannot overflow the stack on long fields.
    """
    return rf'(?:"{_QUOTED_TEXT_PATTERN}")?+(?:[^{_escape_separator(sep)}\r\n]++|\r(?!\n))*+'


def _fields(record: Column, sep: str) -> Column:
    terminated_field_regex = F.lit(f"({_field_pattern(sep)}){_escape_separator(sep)}")
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(sep)), terminated_field_regex, 1
    )

    def unquote_field(field: Column) -> Column:
        unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"', "$1")
        return F.when(
            field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    plain_fields = F.split(record, _escape_separator(sep), -1)
    return F.when(
        record.contains('"'), F.transform(raw_fields, unquote_field)
    ).otherwise(plain_fields)


def load_files(
    files: DataFrame,
    schema: StructType,
    store: ResultStore,
    name: str,
    sep: str = ",",
    day_first: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Save the accepted records of ``files`` as ``name`` and the rejected records as ``<name>_rejected``.

    Returns the accepted table. Rows include ``record_no`` and their file's metadata columns, unless ``distinct``
    is set to deduplicate across all files. Files are read, parsed and written in a single pass; only very large
    ones are deferred to a second pass, which repartitions their records.
    """
    is_large = F.octet_length("content") > _LARGE_FILE_BYTES
    lineage_columns = [*_get_metadata_columns(files), "record_no"]
    outcome = F.nvl2("reject_reason", F.lit("rejected"), F.lit("accepted"))
    # The first pass replaces each large file with a one-record placeholder, which signals that a second pass is needed.
    first_pass_files = files.withColumns(
        {
            "_large": is_large,
            "content": F.when(is_large, "-\n-").otherwise(F.col("content")),
        }
    )
    parsed_df = _parse_records(
        first_pass_files, schema, day_first, partial(_split, sep=sep)
    )
    parsed_df = parsed_df.withColumn(
        _OUTCOME, F.when(F.col("_large"), "put_off").otherwise(outcome)
    ).drop("_large")

    with TempFolder(store.spark, store.root) as temp_folder:
        staging_path = temp_folder.new_path()
        parsed_df.write.parquet(staging_path, partitionBy=_OUTCOME)
        if HadoopFileSystem(store.spark, staging_path).exists(
            f"{staging_path}/{_OUTCOME}=put_off"
        ):
            deferred_df = parse_files(files.where(is_large), schema, sep, day_first)
            deferred_df.withColumn(_OUTCOME, outcome).write.parquet(
                staging_path, "append", _OUTCOME
            )

        def publish_partition(
            target: ResultStore, table: str, partition_value: str, columns: list[str]
        ) -> DataFrame:
            return target.adopt(
                table,
                f"{staging_path}/{_OUTCOME}={partition_value}",
                parsed_df.select(quote_columns(columns)).schema,
            )

        publish_partition(
            store,
            f"{name}_rejected",
            "rejected",
            [*lineage_columns, "reject_reason", "record"],
        )
        if not distinct:
            return publish_partition(
                store, name, "accepted", [*lineage_columns, *schema.names]
            )
        accepted_df = publish_partition(
            ResultStore(store.spark, temp_folder.folder), name, "accepted", schema.names
        )
        return store.write(name, accepted_df.distinct())
