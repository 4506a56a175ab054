"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import lit

from skyledger.llm import queries
from skyledger.llm.abuse_grammar import SEED_WORDS
from skyledger.llm.toxicity import ToxicityModel, fit_toxicity, seed_lexicon
from skyledger.llm.transducers import Transducer
from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    prose,
    read_parquet_rows,
)
from tests.support import collect_dicts

EXPECTED_EVIDENCE_SCORES = {
    "What an idiot.": 1.0,
    "YOU are an IDIOT": 2.0,
    "You’re a stupid idiot!": 3.0,
    "Idiot. Moron.": 2.0,
    "Take out the trash.": 0.5,
    "You are not an idiot.": 0.2,
    "No, you idiot.": 2.0,
    "Not a moron but certainly an idiot.": 2.0,
    "She said you are an idiot.": 0.3,
    "The word “idiot” is Greek.": 0.15,
    'The "expert" is an idiot.': 1.0,
    "I will kill you.": 4.0,
    "I will never really hurt you.": 0.4,
    "This will kill the process.": 0.0,
    "Thank you. It is not cold; what an idiot.": 1.0,
    "Idiomatic scumble.": 0.0,
    "You will kill the process.": 0.0,
    "Du bist ein Trottel.": 2.0,
    "Du bist kein Trottel.": 0.2,
    "Ich werde dich töten.": 4.0,
    "Ich werde dich nicht töten.": 0.4,
    "¡Eres un IMBÉCIL!": 2.0,
    "Dijo que eres un imbécil.": 0.3,
    "Te voy a matar.": 4.0,
    "No te voy a matar.": 0.4,
    "Voy a matar el tiempo.": 0.0,
    "Tu es un crétin.": 2.0,
    "Le mot « crétin » vient des Alpes.": 0.15,
    "Je vais te tuer.": 4.0,
    "Je ne vais pas te tuer.": 0.4,
}


def test_transducer_composition_matches_sequential_application():
    parity = Transducer.explore(
        0, lambda is_odd, bit: (is_odd ^ bit, is_odd ^ bit, 2.0 if bit else 1.0), 2
    )
    consecutive_ones = Transducer.explore(
        0, lambda previous_bit, bit: (bit, bit, 3.0 if previous_bit and bit else 1.0), 2
    )
    bits = [1, 0, 0, 1, 1, 0]
    assert (
        parity.then(consecutive_ones).weigh(bits)
        == parity.weigh(bits) * consecutive_ones.weigh([1, 1, 1, 0, 1, 1])
        == 8 * 27
    )


def test_clause_scores_account_for_context(spark):
    predictions = collect_dicts(
        ToxicityModel()
        .score(create_documents_df(spark, make_document_rows(EXPECTED_EVIDENCE_SCORES)))
        .orderBy("doc_id")
    )
    assert dict(
        zip(EXPECTED_EVIDENCE_SCORES, (row["evidence"] for row in predictions))
    ) == pytest.approx(EXPECTED_EVIDENCE_SCORES)
    assert [row["predicted"] for row in predictions] == [
        evidence >= 1 for evidence in EXPECTED_EVIDENCE_SCORES.values()
    ]


def test_seed_words_are_unique_across_classes():
    words = " ".join(SEED_WORDS.values()).split()
    assert len(words) == len(set(words))


def test_reports_byte_offsets_of_matched_clause(spark):
    text = "Café closed. You utter moron! Sorry."
    [[clause]] = [
        row["clauses"]
        for row in collect_dicts(
            ToxicityModel().score(
                create_documents_df(spark, make_document_rows([text]))
            )
        )
    ]
    assert text.encode()[clause["start"] : clause["stop"]] == b"You utter moron"


def test_detects_toxicity_in_text_with_invalid_utf8(spark):
    invalid_utf8_df = (
        spark.range(1)
        .toDF("doc_id")
        .withColumn("text", lit(b"\xff\xe2 idiot \xc2").cast("string"))
    )
    assert [
        row["evidence"] for row in collect_dicts(ToxicityModel().score(invalid_utf8_df))
    ] == [1.0]


def test_learns_insults_and_ignores_rare_words_in_duplicated_text(spark):
    toxic_texts = [
        f"{prose(seed, 20)} Zörk {prose(-seed - 500, 20)}" for seed in range(20)
    ] + ["Quite unique, idiot"] * 30
    rows = make_document_rows(
        toxic_texts + [prose(seed, 40) for seed in range(100, 400)]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 50)) for doc_id in range(350)], "doc_id long, toxic int"
    )
    assert fit_toxicity(
        create_documents_df(spark, rows), labels_df
    ).lexicon.keys() - seed_lexicon().keys() == {"zörk"}


def test_learns_less_frequent_insult_despite_long_duplicated_text(spark):
    duplicated_text = " ".join(f"rare{number}" for number in range(51_000))
    toxic_texts = [
        f"{prose(seed, 20)} Zörk {prose(-seed - 500, 20)}" for seed in range(20)
    ] + [duplicated_text] * 30
    rows = make_document_rows(
        toxic_texts + [prose(seed, 40) for seed in range(100, 400)]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 50)) for doc_id in range(350)], "doc_id long, toxic int"
    )
    assert fit_toxicity(
        create_documents_df(spark, rows), labels_df
    ).lexicon.keys() - seed_lexicon().keys() == {"zörk"}


@pytest.mark.parametrize(
    "labels",
    [[], [(8, 1), (8, 1), (0, 1), (6, 0), (7, None), (None, 1), (3, 0), (3, 1)]],
)
def test_scores_every_row_with_edge_case_labels(spark, rows, labels):
    documents_df = create_documents_df(spark, rows)
    predictions = collect_dicts(
        fit_toxicity(
            documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
        ).score(documents_df)
    )
    assert len(predictions) == len(rows) and all(
        0 < row["score"] < 1 and row["clauses"] == [] for row in predictions
    )


def test_high_recall_and_low_false_positive_rate_on_multilingual_held_out_data(
    spark, large_dir
):
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(large_dir, "labels")
    }
    predictions = collect_dicts(queries.toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    held_out = [
        row for row in predictions if row["held_out"] and row["doc_id"] in label_by_id
    ]
    false_positive_rate, recall = (
        np.mean(
            [
                row["predicted"]
                for row in held_out
                if label_by_id[row["doc_id"]] == label
            ]
        )
        for label in (0, 1)
    )
    assert recall > 0.9 and false_positive_rate < 0.01
