"""Lossless readers and writers for Parquet, CSV and JSON tables."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walletlens.errors import InputError
from walletlens.operators.joins import measure_size_bytes
from walletlens.session import get_rows_per_task
from walletlens.sources.cells import require_no_cast_errors, cast_to_schema
from walletlens.sources.csv_records import whole_records

CSV_FILE_BYTES_CONFIG_KEY = "spark.walletlens.csvFileBytes"
DEFAULT_CSV_FILE_BYTES = 128 << 20

# Standard CSV (RFC 4180). Spark's defaults escape with backslashes, trim values and drop NUL characters.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With multiLine enabled, CSV files are not splittable: Spark reads each file in a single task.
READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}
WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, "emptyValue": ""},
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_CSV_FIELD_PATTERN = r'(?:(?:"[^"\r]*+")++|[^",\r]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\r?\z"


def get_csv_file_bytes(spark: SparkSession) -> int:
    """Return the size threshold, in bytes, up to which a CSV file is read by a single task."""
    return int(spark.conf.get(CSV_FILE_BYTES_CONFIG_KEY, str(DEFAULT_CSV_FILE_BYTES)))


def estimate_row_bytes(df: DataFrame) -> int:
    """Estimate the CSV row size of a stored table. The data is measured because raw strings are unbounded."""
    return measure_size_bytes(df) // max(df.count(), 1) + 1


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
    gzip: bool = False,
    rebalance: bool = True,
    row_bytes: int = 1,
) -> None:
    """Write a table to a folder that must not exist yet. CSV output has a header and encodes nulls as empty fields.

    Each CSV file is read by a single task, so files are capped at ``get_rows_per_task`` rows,
    or fewer if rows of ``row_bytes`` each would exceed ``get_csv_file_bytes``.
    With ``gzip``, CSV files are written as ``.csv.gz``, which ``read_table`` decompresses transparently.
    Without ``rebalance``, each task writes its own file per value of ``partition_by``, which avoids a shuffle.
    """
    options = WRITE_OPTIONS[file_format]
    if file_format == "csv":
        max_rows_per_file = min(
            get_rows_per_task(df.sparkSession),
            max(get_csv_file_bytes(df.sparkSession) // row_bytes, 1),
        )
        options = (
            options
            | {"maxRecordsPerFile": max_rows_per_file}
            | (_GZIP_OPTIONS if gzip else {})
        )
    # A small local DataFrame would otherwise be written as one file per row.
    output_df = df.coalesce(1) if df.isLocal() else df
    if partition_by and rebalance:
        output_df = output_df.hint("rebalance", partition_by)
    output_df.write.save(path, file_format, partitionBy=partition_by, **options)


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
    **options: object,
) -> DataFrame:
    """Read a file or folder. Without ``schema``, Parquet uses its embedded schema and all CSV columns are strings."""
    try:
        return spark.read.load(
            path,
            format=file_format,
            schema=schema,
            **READ_OPTIONS[file_format] | options,
        )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"No {file_format} table at {path}.") from error
        raise


def load_source_table(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    optional_columns: Collection[str] = (),
    line_breaks: bool = True,
) -> DataFrame:
    """Read a source table and cast it to ``schema``, raising ``InputError`` if a required column is missing.

    Columns are matched by name, ignoring order and case. Extra columns are dropped, and missing
    ``optional_columns`` are null. CSV files are split across tasks if ``line_breaks`` is false, meaning
    they have no multiline values. Large files are split either way.
    The ``unfit_cells`` column records each row's values that could not be cast to their declared types.
    """
    source_df = read_table(spark, path, file_format)
    require_columns(source_df.schema, schema, optional_columns, path)
    if file_format == "csv":
        source_df = _read_csv_text(spark, path, source_df.schema, line_breaks)
    return cast_to_schema(source_df, schema)


def _read_csv_text(
    spark: SparkSession, path: str, header_schema: StructType, line_breaks: bool
) -> DataFrame:
    df = read_table(spark, path, "csv", header_schema, multiLine=line_breaks)
    if not line_breaks:
        return df
    lines_df = spark.read.text(path, lineSep="\n")
    single_line_files, multiline_files = _classify_large_files(lines_df)
    split_dfs, reassembled_files = [], []
    if single_line_files:
        single_line_df = read_table(spark, path, "csv", header_schema, multiLine=False)
        split_dfs.append(
            single_line_df.filter(_is_from_files(single_line_df, single_line_files))
        )
    if multiline_files:
        records_df, reassembled_files = whole_records(
            lines_df.filter(_is_from_files(lines_df, multiline_files)),
            header_schema.names,
        )
        parsed_record = F.from_csv(
            "record",
            header_schema.toDDL(),
            _CSV_DIALECT | {"mode": "FAILFAST", "lineSep": "\n"},
        )
        split_dfs.append(records_df.select(F.inline(F.array(parsed_record))))
    if split_files := single_line_files + reassembled_files:
        df = df.filter(~_is_from_files(df, split_files))
    return reduce(DataFrame.union, [*split_dfs, df])


def _is_from_files(df: DataFrame, file_paths: list[str]) -> Column:
    return df.metadataColumn("_metadata").file_path.isin(file_paths)


def _classify_large_files(lines_df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the files to split across tasks as two lists: those with one complete record per line, and the rest.

    Files small enough for a single task are pruned without being opened.
    """
    threshold_bytes = get_csv_file_bytes(lines_df.sparkSession)
    large_file_lines_df = lines_df.filter(
        f"_metadata.file_size > {threshold_bytes} AND NOT endswith(_metadata.file_name, '.gz')"
    )
    is_plain = F.every(F.col("value").rlike(_CSV_RECORD_PATTERN)).alias("is_plain")
    is_split = (F.max("_metadata.file_block_start") > 0).alias("is_split")
    files = (
        large_file_lines_df.groupBy("_metadata.file_path")
        .agg(is_plain, is_split)
        .collect()
    )
    single_line_files = [file.file_path for file in files if file.is_plain]
    return single_line_files, [
        file.file_path for file in files if file.is_split and not file.is_plain
    ]


def read_source_table_strict(
    spark: SparkSession, path: str, *args, **kwargs
) -> DataFrame:
    """Read a table like ``load_source_table``, but raise on any cast error."""
    return require_no_cast_errors(load_source_table(spark, path, *args, **kwargs), path)


def require_columns(
    source_schema: StructType,
    expected_schema: StructType,
    optional_columns: Collection[str],
    path: str,
) -> None:
    source_columns = [name.lower() for name in source_schema.names]
    if missing_columns := [
        name
        for name in expected_schema.names
        if name not in source_columns and name not in optional_columns
    ]:
        raise InputError(
            f"{path} lacks the required columns: {', '.join(missing_columns)}."
        )
