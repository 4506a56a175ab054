"""Remove boilerplate lines that appear on many sites, such as menus, notices and licence lines.

Frequency is measured in distinct sites, so a line repeated on every page of a single site is kept. Lines are split
on newlines and compared after trimming ASCII whitespace. All processing runs in the JVM.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.corpus import (
    DOCUMENT_KEY,
    nest_rows,
    digest,
    document_key,
    disable_broadcast,
)
from skyledger.scratch import Workspace, materialise

# Most licence lines appear on six sites even in a thousand documents. Lines on fewer are mostly from copied articles.
MIN_SITES = 6
SKETCH_BITS = 12
WHITESPACE = " \t\v\f\r"

# An estimate is trusted if it lies more than this many standard errors from the threshold.
SKETCH_MARGIN_STD_ERRORS = 8


def boilerplate_report(
    documents: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and the cleaned ``text`` for each row.

    Non-blank lines found on at least ``min_sites`` sites are removed. Null sites are not counted, but their documents
    are still cleaned. Null text stays null and has no lines; text with every line removed becomes empty.
    """
    marked = _mark_boilerplate_lines(documents, min_sites, site_col)
    return marked.select(
        col("row.doc_id").alias("doc_id"),
        coalesce(array_size(_split_lines(col("row.text"))), lit(0))
        .cast("long")
        .alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed"),
        _cleaned_text().alias("text"),
    )


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    spare_copies: bool = False,
) -> DataFrame:
    """Return all rows and columns, with ``text`` cleaned as in ``boilerplate_report``.

    With ``spare_copies``, copied articles are not treated as boilerplate, so document deduplication can keep one
    copy. A text duplicated in full on at least ``min_sites`` sites is left unchanged, and identical texts count once:
    a line must also occur in at least ``min_sites`` distinct texts.
    """
    marked = _mark_boilerplate_lines(documents, min_sites, site_col, spare_copies)
    return marked.select(
        col("row").withField("text", _cleaned_text()).alias("row")
    ).select("row.*")


def find_common_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line_hash`` that occurs with at least ``min_sites`` distinct ``site`` values.

    Each task shuffles one HyperLogLog sketch per line, so even the most frequent line costs only a few kilobytes.
    Exact counts are computed only for lines whose estimate is near the threshold, and those have few sites.
    """
    margin = 1 + min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    sites = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites")
    with Workspace() as work:
        candidates = work.store(
            occurrences.groupBy("line_hash")
            .agg(sites)
            .filter(col("sites") >= min_sites - margin)
        )
        is_certain = col("sites") >= min_sites + margin
        borderline = occurrences.join(
            candidates.filter(~is_certain), "line_hash", "left_semi"
        )
        exact_counts = borderline.groupBy("line_hash").agg(
            count_distinct("site").alias("sites")
        )
        common_lines = candidates.filter(is_certain).unionByName(
            exact_counts.filter(col("sites") >= min_sites)
        )
        return materialise(common_lines.select("line_hash"))


def _mark_boilerplate_lines(
    docs: DataFrame, min_sites: int, site_col: str, spare_copies: bool = False
) -> DataFrame:
    """Return each ``row`` with any boilerplate line numbers in ``removed``. Only the final join shuffles text."""
    site_hash = when(col(site_col).isNotNull(), xxhash64(site_col)).alias("site")
    texts = docs.select(*document_key(), site_hash, "text")
    lines = texts.select(
        *DOCUMENT_KEY,
        "site",
        posexplode(_split_lines(col("text"))).alias("number", "line")
    )
    trimmed = btrim("line", lit(WHITESPACE))
    hashed = lines.filter(trimmed != "").withColumn("line_hash", digest(trimmed))
    with Workspace() as work:
        occurrences = work.store(hashed.drop("line"))
        matches = occurrences.join(
            find_common_lines(occurrences, min_sites), "line_hash", "left_semi"
        )
        if spare_copies:
            matches = _exclude_copied_documents(work.store(matches), min_sites, work)
        line_numbers = matches.select(*DOCUMENT_KEY, "number").distinct()
        removals = materialise(
            line_numbers.groupBy(*DOCUMENT_KEY).agg(
                collect_list("number").alias("removed")
            )
        )
    return nest_rows(docs, *document_key()).join(
        disable_broadcast(removals), DOCUMENT_KEY, "left"
    )


def _exclude_copied_documents(
    matches: DataFrame, min_sites: int, work: Workspace
) -> DataFrame:
    """Drop matches caused by duplicate documents. Every line of a widely copied text is already in ``matches``."""

    def frequent_keys(key_col: str, value_col: str) -> DataFrame:
        counts = matches.groupBy(key_col).agg(count_distinct(value_col).alias("values"))
        return work.store(counts.filter(col("values") >= min_sites).select(key_col))

    shared_lines = frequent_keys("line_hash", "text_hash")
    copied_texts = frequent_keys("text_hash", "site")
    return matches.join(shared_lines, "line_hash", "left_semi").join(
        copied_texts, "text_hash", "left_anti"
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _cleaned_text() -> Column:
    """Drop the ``removed`` lines. The text is split once and then indexed, so the cost is linear in the line count."""

    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), array_size(lines) - 1), col("removed"))
        return array_join(transform(indices, lambda index: lines[index]), "\n")

    cleaned = transform(array(_split_lines(col("row.text"))), join_remaining_lines)[0]
    return when(col("removed").isNull(), col("row.text")).otherwise(cleaned)
