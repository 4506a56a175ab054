import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from skyledger.llm import boilerplate, queries
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    make_document_rows,
    prose,
    read_parquet_rows,
)
from tests.support import assert_same_rows


def run_reference_sql(rows):
    with duckdb.connect() as connection:
        connection.register("documents", pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))
        return connection.sql(queries.BOILERPLATE_LINES_SQL).to_arrow_table()


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_reference_sql(read_parquet_rows(sample_dir, "documents"))
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(queries.boilerplate_lines(spark, sample_dir), expected)


def test_matches_reference_sql_on_edge_cases(spark, rows):
    rows += [
        row | {"text": row["text"] and f"{row['text']}\n\n Menu\r"} for row in rows
    ]
    assert_same_rows(
        boilerplate.boilerplate_report(create_documents_df(spark, rows)),
        run_reference_sql(rows),
    )


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    pages = [
        ("a", "menu\nown\n\nown"),
        ("a", "own"),
        ("b", " menu\t"),
        (None, "own\nmenu\n"),
        (None, None),
    ]
    rows = [
        {"doc_id": doc_id, "source": site, "text": text}
        for doc_id, (site, text) in enumerate(pages)
    ]
    expected = [
        (0, 4, 1, "own\n\nown"),
        (1, 1, 0, "own"),
        (2, 1, 1, ""),
        (3, 3, 1, "own\n"),
        (4, 0, 0, None),
    ]
    assert_same_rows(
        boilerplate.boilerplate_report(create_documents_df(spark, rows), min_sites=2),
        expected,
    )


def test_removes_line_on_six_sites_but_keeps_line_on_five(spark):
    pages = [f"Page {i}" for i in range(6)]
    posts_with_quote = [f"Post {i}\nA quotation." for i in range(5)]
    df = create_documents_df(
        spark,
        make_document_rows(
            [f"{page}\nAll rights reserved." for page in pages] + posts_with_quote
        ),
    )
    assert_same_rows(
        boilerplate.boilerplate_report(df).select("doc_id", "text"),
        list(enumerate(pages + posts_with_quote)),
    )


@pytest.mark.parametrize("sketch_bits", [4, 8])
def test_find_common_lines_is_exact_with_low_precision_sketch(spark, sketch_bits):
    lines = spark.range(1, 700).select(col("id").alias("line_hash"))
    occurrences = lines.withColumn("number", explode(sequence(lit(1), "line_hash")))
    occurrences = occurrences.withColumn("site", xxhash64("line_hash", "number"))
    common_lines = boilerplate.find_common_lines(
        occurrences.union(occurrences), 300, sketch_bits
    )
    assert_same_rows(common_lines, [(site_count,) for site_count in range(300, 700)])


def test_spare_copies_preserves_widely_duplicated_article(spark):
    article = prose(1, 100)
    pages = [prose(seed, 100) for seed in range(10, 22)]
    df = create_documents_df(
        spark,
        make_document_rows(
            [article] * 12 + [f"{page}\nAll rights reserved" for page in pages]
        ),
    )
    cleaned = boilerplate.remove_boilerplate(df, spare_copies=True)
    assert_same_rows(
        cleaned, create_documents_df(spark, make_document_rows([article] * 12 + pages))
    )


def test_query_plan_has_no_python_udfs(spark, sample_dir, capsys):
    queries.boilerplate_lines(spark, sample_dir).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
