"""Shared helpers for reading a corpus, building document keys and preserving input rows across operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from skyledger.llm.blocks import slice_texts
from skyledger.sources.datasets import repartition_if_single_file

DOCUMENT_KEY = ["doc_rank", "text_hash"]
MAX_DOC_RANK = 2**63 - 1

# Use smaller Arrow batches than Spark's 64 MB default, because each task holds several off-heap copies.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a corpus directory.

    Also sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless it is already configured.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    path = f"{data_dir}/{name}.parquet"
    return repartition_if_single_file(spark.read.parquet(path), path)


def doc_id() -> Column:
    """Cast ``doc_id`` from any integer type to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def document_key() -> list[Column]:
    """Return the non-null ``DOCUMENT_KEY`` columns, which order documents by id and then by text hash."""
    return [
        coalesce(doc_id(), lit(MAX_DOC_RANK)).alias("doc_rank"),
        xxhash64(text_bytes()).alias("text_hash"),
    ]


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, which makes collisions negligible for any corpus."""
    return unhex(substring(sha2(value, 256), 1, 32))


def nest_rows(documents: DataFrame, *columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return documents.select(struct("*").alias("row"), *columns)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the corpus, so small files do not trigger a broadcast."""
    return df.hint("merge")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id's decimal string modulo ``num_folds`` is ``fold``. False for a null id."""
    return (crc32(doc_id().cast("string").cast("binary")) % num_folds).eqNullSafe(fold)


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids, non-binary values and ids with conflicting labels."""
    valid_labels = (
        labels.select(doc_id(), col(column).cast("int").alias("label"))
        .dropna()
        .filter(col("label").isin(0, 1))
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(col("label") == col("highest")).drop("highest")


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the text bytes as an Arrow UDF, passing about 1 MB of complete texts per call."""

    @arrow_udf(result_type)
    def measure_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_texts(texts)]
        )

    return measure_texts(text_bytes())
