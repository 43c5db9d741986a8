"""CSV I/O for raw records: reading landing files, exporting, and restoring files from lines."""

from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    expr,
    first,
    floor,
    length,
    lit,
    min_by,
    rank,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    url_decode,
    when,
)

from watchlake.schemas import CSV_HEADER, RAW_SCHEMA, RAW_FIELDS
from watchlake.sources.files import FileSystemClient

# Landing files hold one record per line, which lets Spark split a large file across tasks. The
# reader only splits lines and skips headers and blank lines. It would fail on a line with too many
# fields, so the separator is set to a character that cannot occur within a line.
_LINE_OPTIONS = {"header": True, "sep": "\r", "quote": "", "recursiveFileLookup": True}
_LINE_SCHEMA = "line string"
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"(?=,)|[^,]*+),'

# A file may arrive as a folder of chunks, in which case lineage records the folder path.
_CHUNK_PATH_PATTERN = r"/piece=-?\d+/[^/]+\z"

# Exported values may contain any character. Setting `lineSep` preserves embedded carriage returns.
EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

MAX_LINES_PER_FILE = 2_000_000
LINES_PER_CHUNK = 100_000


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records from a CSV file, folder or glob as strings, with their `_source_file`.

    Fields are mapped by position. Empty and missing fields become null; extra fields are dropped.
    """
    return _parse_fields_by_position(read_lines(spark, path))


def read_lines(
    spark: SparkSession, path: str, *, skip_headers: bool = True
) -> DataFrame:
    """Read the non-blank lines of CSV files as (line, _source_file, in_first_block)."""
    reader = (
        spark.read.schema(_LINE_SCHEMA)
        .options(**_LINE_OPTIONS)
        .option("header", skip_headers)
    )
    in_first_block = expr("_metadata.file_block_start = 0 AS in_first_block")
    return reader.csv(path).select("line", _source_file(), in_first_block)


def list_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """List each `_source_file` that `read_landing_files` would read, without opening any files."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files.select(_source_file()).distinct()


def stream_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the same records as `read_landing_files`, processing each file once."""
    lines = spark.readStream.schema(_LINE_SCHEMA).options(**_LINE_OPTIONS).csv(path)
    return _parse_fields_by_position(lines.select("line", _source_file()))


def split_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields and unquote them, preserving quoted commas."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN)), unquote_field
    )
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def export_records(records: DataFrame, path: str) -> None:
    """Write the raw fields to a new folder as CSV files, preserving every character."""
    writer = records.select(*RAW_FIELDS).write.options(**EXPORT_OPTIONS)
    writer.option("maxRecordsPerFile", MAX_LINES_PER_FILE).csv(path)


def read_export(
    spark: SparkSession, path: str, *, with_lineage: bool = False
) -> DataFrame:
    """Read the output of `export_records`. CSV cannot distinguish empty strings from nulls."""
    records = spark.read.schema(RAW_SCHEMA).options(**EXPORT_OPTIONS).csv(path)
    return records.select("*", _source_file()) if with_lineage else records


def restore_files(
    lines: DataFrame, path: str, max_lines: int = LINES_PER_CHUNK
) -> None:
    """Rebuild CSV files in a new folder from a table of (file_name, line_no, line_text).

    To write large files in parallel, each file becomes a folder `file=_<encoded name>` of chunks
    of at most `max_lines` input lines, each starting with the file's header. Readers report the
    folder as a single `_source_file`.
    """
    chunked_lines = lines.withColumn("piece", floor(col("line_no") / max_lines))
    (
        chunked_lines.unionByName(
            _missing_headers(chunked_lines), allowMissingColumns=True
        )
        .selectExpr(
            "'_' || url_encode(file_name) AS file", "piece", "line_no", "line_text"
        )
        .repartition("file", "piece")
        .sortWithinPartitions("file", "piece", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file", "piece")
        .text(path)
    )


def restored_file_name(path_column: str) -> Column:
    """Extract the original file name from a column holding the full path of a restored file."""
    encoded = regexp_extract(path_column, r"/file=_([^/]*)\z", 1)
    # Percent signs in the encoded name were escaped twice: in the partition path, then in the URI.
    return url_decode(replace(encoded, lit("%2525"), lit("%")))


def list_restored_files(spark: SparkSession, path: str) -> list[str]:
    """List the subfolders written by `restore_files`, sorted by original file name."""
    return sorted(
        FileSystemClient(spark).subfolders(path),
        key=lambda name: unquote_plus(unquote(name)),
    )


def _source_file() -> Column:
    return regexp_replace("_metadata.file_path", _CHUNK_PATH_PATTERN, "").alias(
        "_source_file"
    )


def _parse_fields_by_position(lines: DataFrame) -> DataFrame:
    field_exprs = (
        f"nullif(get(fields, {i}), '') AS `{name}`" for i, name in enumerate(RAW_FIELDS)
    )
    split_lines = lines.withColumn("fields", split_fields(col("line")))
    return split_lines.selectExpr(*field_exprs, "_source_file")


def _missing_headers(chunked_lines: DataFrame) -> DataFrame:
    """Return a header line for each chunk whose first record would otherwise be read as a header.

    This applies to every chunk after a file's first, and to a first chunk with a blank header.
    """
    file_window = Window.partitionBy("file_name").orderBy("piece")
    return (
        chunked_lines.groupBy("file_name", "piece")
        .agg(min_by("line_text", "line_no").alias("opening"))
        .withColumn("header", first("opening").over(file_window))
        .withColumn("place", rank().over(file_window))
        .filter("place > 1 OR trim(header) = ''")
        .withColumn("line_text", expr(f"if(trim(header) = '', '{CSV_HEADER}', header)"))
        .select("file_name", "piece", "line_text")
    )
