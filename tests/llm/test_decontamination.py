import re
from random import Random

import duckdb
import pytest

from skyledger.llm import decontamination, positional_index, queries
from skyledger.scratch import materialise
from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    odd_rows,
    prose,
    get_text_bytes,
)
from tests.support import assert_same_rows, collect_dicts

BENCHMARK_ITEMS = [
    (10, " ".join(prose(1, 120).split()[30:45])),
    (9, " ".join(prose(1, 120).split()[40:52])),
    (2, "AB, ab!"),
    (2, "x"),
    (2, "x"),
    (None, "ha " * 12),
    (3, None),
    (4, "?!"),
    (5, "日本語"),
    (6, "été été"),
]


def split_words(text: bytes):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def reference_matched_words(words, item_words, window, slop=0):
    """Return the word positions covered by any phrase of the benchmark item, using a brute-force scan."""
    matched_positions = set()
    for phrase in (
        item_words[pos : pos + window]
        for pos in range(max(len(item_words) - window + 1, bool(item_words)))
    ):
        for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
            lookahead = enumerate(words[start : start + len(phrase) + slop], start)
            positions = [
                next((pos for pos, word in lookahead if word == term), None)
                for term in phrase
            ]
            if None not in positions:
                matched_positions.update(range(start, positions[-1] + 1))
    return matched_positions


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_contamination_matches_reference_on_edge_cases(spark, rows, items):
    expected = []
    for row in rows:
        words = split_words(get_text_bytes(row))
        matches = [
            (
                item_id,
                reference_matched_words(words, split_words((text or "").encode()), 10),
            )
            for item_id, text in items
        ]
        covered = set().union(*(positions for _, positions in matches))
        matched_ids = sorted(
            {
                str(item_id)
                for item_id, positions in matches
                if positions and item_id is not None
            }
        )
        expected.append(
            (row["doc_id"], len(words), len(covered), matched_ids, bool(covered))
        )
    report_df = decontamination.measure_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert_same_rows(
        report_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_search_finds_all_spans_across_segments_and_query_blocks(
    spark, slop, monkeypatch
):
    monkeypatch.setattr(positional_index, "CANDIDATES_AT_ONCE", 100)
    rng = Random(slop)
    texts = [" ".join(rng.choices("aabcde", k=rng.randrange(40))) for _ in range(30)]
    items = [" ".join(rng.choices("aabcde", k=rng.randrange(8))) for _ in range(30)]
    index_df = materialise(
        positional_index.build_index(
            create_documents_df(spark, make_document_rows(texts)), segment_bytes=200
        )
    )
    queries_df = create_benchmark_df(spark, list(enumerate(items))).toDF(
        "query_id", "text"
    )
    spans_df = positional_index.search(
        index_df, queries_df, window=4, slop=slop, block_bytes=1000
    )
    document_spans = collect_dicts(
        spans_df.join(
            positional_index.indexed_documents(index_df), ["segment", "document"]
        )
    )
    actual = [
        (row["doc_id"], int(row["query_id"]), pos)
        for row in document_spans
        for pos in range(row["start"], row["stop"])
    ]
    assert sorted(actual) == [
        (doc_id, item_id, pos)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for pos in sorted(reference_matched_words(text.split(), item.split(), 4, slop))
    ]


def test_only_contaminated_rows_are_dropped(spark):
    article = prose(1, 120)
    clean_rows = [
        row
        for row in odd_rows()
        if row["doc_id"] not in (8, 9, 10) and row["text"] != article
    ]
    decontaminated_df = decontamination.drop_contaminated(
        create_documents_df(spark, odd_rows()),
        create_benchmark_df(spark, [(1, article)]),
    )
    assert_same_rows(decontaminated_df, create_documents_df(spark, clean_rows))


def test_benchmark_overlap_matches_sql_on_sample(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create(name)
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)
