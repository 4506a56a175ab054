import pytest

import corpus_pipeline
from skyledger.llm.corpus import read_table
from skyledger.scratch import materialise
from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    make_document_rows,
    prose,
    read_parquet_rows,
)
from tests.support import assert_same_rows, collect_dicts


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, sample_dir, rows, name, stage
):
    documents_df = create_documents_df(spark, rows)
    result_df = materialise(stage(spark, documents_df, sample_dir))
    assert result_df.dtypes == documents_df.dtypes or name == "packing"
    assert result_df.isEmpty() == (not rows)


def test_each_stage_removes_its_injected_bad_data(spark, sample_dir):
    corpus = read_parquet_rows(sample_dir, "documents")
    benchmark_text = read_parquet_rows(sample_dir, "benchmark")[0]["text"]
    high_quality_ids = {
        row["doc_id"]
        for row in read_parquet_rows(sample_dir, "labels")
        if row["quality"] == 1
    }
    original_doc, contaminated_doc, *pages = [
        row
        for row in corpus
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 2000
    ]
    boilerplate = "A made-up notice on many sites."
    for page in pages:
        page["text"] += f"\n{boilerplate}"
    contaminated_doc["text"] += f" {benchmark_text}"
    spam_doc = {"doc_id": -1, "text": "BUY!! ### " * 80}
    near_duplicate_doc = {
        "doc_id": 10**6,
        "text": replace_random_words(original_doc["text"], 1, 1),
    }

    documents_df, stage_outputs = (
        create_documents_df(spark, [*corpus, spam_doc, near_duplicate_doc]),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialise(stage(spark, documents_df, sample_dir))
        stage_outputs.append(
            {row["doc_id"]: row["text"] for row in collect_dicts(documents_df)}
        )
    classified, stripped, deduplicated, decontaminated = stage_outputs

    assert spam_doc["doc_id"] not in classified and len(
        high_quality_ids - classified.keys()
    ) < 0.02 * len(high_quality_ids)
    assert stripped.keys() == classified.keys() and not any(
        boilerplate in text for text in stripped.values()
    )
    assert near_duplicate_doc["doc_id"] in stripped.keys() - deduplicated.keys()
    assert (
        len(set(deduplicated.values())) == len(deduplicated)
        and stripped[original_doc["doc_id"]] in deduplicated.values()
    )
    assert contaminated_doc[
        "doc_id"
    ] in deduplicated.keys() - decontaminated.keys() and len(
        decontaminated
    ) > 0.9 * len(
        deduplicated
    )
    assert documents_df.filter("n_chars != length(text)").isEmpty()


def strip_texts(spark, texts):
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, create_documents_df(spark, make_document_rows(texts)), ""
    )
    return [row["text"] for row in collect_dicts(stripped_df.orderBy("doc_id"))]


def test_strips_long_shared_footer_from_short_pages(spark):
    footer = prose(1, 200)
    bodies = [prose(seed, 5) for seed in range(10, 22)]
    assert strip_texts(spark, [f"{body}\n{footer}" for body in bodies] + [footer]) == [
        *bodies,
        "",
    ]


@pytest.mark.parametrize("variants", [2, 12])
def test_boilerplate_removal_preserves_duplicated_article_with_variants(
    spark, variants
):
    article = prose(1, 200)
    texts = [article] * 12 + [
        replace_random_words(article, seed, 1) for seed in range(variants)
    ]
    assert strip_texts(spark, texts)[:12] == [article] * 12


def test_duplicated_article_with_few_variants_is_not_boilerplate(spark):
    texts = [replace_random_words(prose(1, 200), seed, 1) for seed in range(3)] * 4
    assert strip_texts(spark, texts) == texts


def test_pipeline_run_matches_applying_stages_in_order(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    df = read_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES:
        df = materialise(stage(spark, df, data_dir))
    assert (
        0
        < df.select("doc_id").distinct().count()
        < read_table(spark, data_dir, "documents").count()
    )
    assert_same_rows(
        *(
            pieces_df.drop("sequence_id", "offset")
            for pieces_df in (corpus_pipeline.run(spark, data_dir), df)
        )
    )
