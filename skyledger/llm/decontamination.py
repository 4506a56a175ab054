"""Detect benchmark contamination in training documents using a positional index of the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from skyledger.llm import positional_index
from skyledger.llm.corpus import (
    DOCUMENT_KEY,
    nest_rows,
    document_key,
    disable_broadcast,
)
from skyledger.scratch import Workspace, materialise

WINDOW_WORDS = 10


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Index the documents and return the result of ``measure_contamination_in_index``."""
    with Workspace() as workspace:
        index = workspace.store(positional_index.build_index(documents))
        return materialise(
            measure_contamination_in_index(index, benchmark, window, slop)
        )


def measure_contamination_in_index(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``matches`` and ``contaminated`` per indexed row.

    A word counts as a hit if it is part of a match of ``window`` consecutive words from a benchmark item
    (``item_id``, ``text``), or of an entire shorter item. ``slop`` is the number of inserted words allowed.
    ``matches`` holds the matched word spans per item, and ``item_ids`` are distinct and sorted as strings.

    Null texts in either input have no words. An item with a null id produces hits but is omitted from ``item_ids``.
    A stored index can be reused across benchmarks.
    """
    hits = positional_index.search(
        index, benchmark.select(col("item_id").alias("query_id"), "text"), window, slop
    )
    match = struct("start", "stop", col("query_id").alias("item_id"))
    matches_by_document = hits.groupBy("segment", "document").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    documents = positional_index.indexed_documents(index).join(
        matches_by_document, ["segment", "document"], "left"
    )
    matches = coalesce("matches", array())
    return documents.select(
        "doc_id",
        "n_words",
        _count_covered_words(matches).alias("n_hit"),
        array_sort(array_distinct(array_compact(matches["item_id"]))).alias("item_ids"),
        matches.alias("matches"),
        col("matches").isNotNull().alias("contaminated"),
        *DOCUMENT_KEY,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the uncontaminated rows with all their columns, preserving duplicates."""
    contaminated_keys = (
        measure_contamination(documents, benchmark, window, slop)
        .filter("contaminated")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return (
        nest_rows(documents, *document_key())
        .join(disable_broadcast(contaminated_keys), DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        word_count = acc["words"] + max_stop - greatest(acc["reach"], span["start"])
        return struct(word_count.alias("words"), max_stop.alias("reach"))

    initial = struct(
        lit(0).cast("long").alias("words"), lit(0).cast("long").alias("reach")
    )
    return aggregate(sorted_spans, initial, merge_span)["words"]
