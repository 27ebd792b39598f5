"""A persisted Bloom filter of all tag values, for testing names for membership without reading the map."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from kerbstone.operators.joins import skew_safe_join
from kerbstone.sinks.tables import write_tables

# Three values per 64-bit word, with six bits each, give a false positive rate of about 1 in 600.
_VALUES_PER_WORD = 3
_BITS_PER_VALUE = 6


@dataclass(frozen=True)
class ValueFilter:
    """A blocked Bloom filter: all the bits for a value are in the same 64-bit word.

    The words are stored as a `(word, bits)` table rather than a single object. The filter is built by
    an aggregation and probed by a join, so it scales with the map without having to fit in memory.
    """

    words: DataFrame
    size: int

    @classmethod
    def build(cls, df: DataFrame, column: str, output_dir: str) -> "ValueFilter":
        """Build a filter from the strings in `column` and write it to a new directory."""
        spark = df.sparkSession
        values = df.select(column).dropna()
        num_words = (
            values.agg(approx_count_distinct(column)).first()[0] // _VALUES_PER_WORD + 1
        )
        tables = {
            "words": values.groupBy(_word_index(column, num_words)).agg(
                bit_or(_bit_mask(column)).alias("bits")
            ),
            "size": spark.range(num_words, num_words + 1, numPartitions=1).toDF("size"),
        }
        return cls(write_tables(spark, tables, output_dir)["words"], num_words)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ValueFilter":
        """Load a filter written by `build`."""
        return cls(
            spark.read.parquet(f"{path}/words"),
            spark.read.parquet(f"{path}/size").first()["size"],
        )

    def screen(self, df: DataFrame, column: str) -> DataFrame:
        """Add a `maybe_present` column that is true for every value in the filter and for rare false positives."""
        joined_df = skew_safe_join(
            df.select("*", _word_index(column, self.size)), self.words, "word", "left"
        )
        missing_bits = _bit_mask(column).bitwiseAND(bitwise_not("bits"))
        return joined_df.select(
            *df.columns, missing_bits.eqNullSafe(0).alias("maybe_present")
        )


def _word_index(column: str, num_words: int) -> Column:
    return pmod(xxhash64(column), num_words).alias("word")


def _bit_mask(column: str) -> Column:
    """Build a value's bit mask from a second hash, using each 6-bit group as a bit position in the word."""
    digest = xxhash64(lit(1), column)
    one = lit(1).cast("bigint")
    mask = lit(0)
    for index in range(_BITS_PER_VALUE):
        bit_position = shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_position))
    return mask
