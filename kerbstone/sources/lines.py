"""Read text files as `(doc, line_no, line)` rows, the input format of all XML and CSV readers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from kerbstone import schemas
from kerbstone.operators.ordering import row_index_in_partition

# An input split has no more lines than bytes. Reserving this many line numbers per byte keeps a
# file's splits in order even if one task reads a thousand of them.
_LINE_NUMBERS_PER_BYTE = 1024


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, folder or glob pattern. A path ending in `.parquet` is read as a table of lines.

    `doc` is the file URI. `line_no` increases monotonically within a file but is not consecutive, so each
    split of a large file can be numbered without counting the preceding lines.
    """
    if _is_parquet_path(path):
        return spark.read.schema(schemas.LINES).parquet(path)
    return _with_line_numbers(
        spark.read.text(path, recursiveFileLookup=True), col("value").alias("line")
    )


def read_markup(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, but split files before every `<` instead of at line breaks, for the XML readers.

    Rows have a `fragment` column instead of `line` and stay small even if the file is a single line.
    Any text before a file's first `<` is also prefixed with `<`.
    """
    if _is_parquet_path(path):
        return read_lines(spark, path)
    fragment = concat(lit("<"), "value").alias("fragment")
    return _with_line_numbers(
        spark.read.text(path, lineSep="<", recursiveFileLookup=True), fragment
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _with_line_numbers(df: DataFrame, text_col: Column) -> DataFrame:
    line_no = (
        col("_metadata.file_block_start") * _LINE_NUMBERS_PER_BYTE
        + row_index_in_partition()
    )
    return df.select(
        col("_metadata.file_path").alias("doc"), line_no.alias("line_no"), text_col
    )
