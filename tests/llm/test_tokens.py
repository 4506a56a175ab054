"""Tests for tokenization, Elias-Fano encoding and token files. The invalid UTF-8 bytes are synthetic test data."""

import os
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from skyledger.llm import queries, token_files, tokenization
from skyledger.llm.elias_fano import EliasFano
from skyledger.llm.tokenization import Encoder, load_vocabulary
from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    prose,
    read_parquet_rows,
)
from tests.support import assert_same_rows, collect_dicts

FRAGMENTS = [
    *" \n\t\r.,!'aZ7é×я日  　\x85\x00\x1c\U0001f600",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode_texts(encoder, texts):
    offsets, token_ids = encoder.encode(pa.array(texts).cast(pa.binary()))
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


def token_ids_to_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@settings(deadline=None, derandomize=True, max_examples=500)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunked_encoding_matches_reference(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_encoding_matches_reference_with_full_cache_and_invalid_utf8(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenization, "CACHE_BYTES", 500)
    encoder = Encoder(vocabulary)
    for text in [
        *(prose(seed, 200, 300).encode() for seed in range(4)),
        b"a \xff\xc3 b\xe2\x80.",
    ]:
        assert encode_texts(encoder, [text]) == [
            plain_ids(text.decode(errors="replace"))
        ]


def test_other_tokenizers_encode_without_chunking():
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["", "Hello,  Wörld.\nBye"]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encode_texts(Encoder(load_vocabulary(path, end_id=7)), texts) == expected


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)).map(sorted))
def test_elias_fano_round_trips_sorted_integers(numbers):
    data = b"??" + EliasFano.encode(numbers).to_bytes()
    encoded, end_offset = EliasFano.from_bytes(data, 2)
    assert encoded.select(0, len(encoded)).tolist() == list(
        encoded
    ) == numbers and end_offset == len(data)


def test_elias_fano_has_near_optimal_size_and_selects_across_sample_boundaries():
    numbers = np.cumsum(np.random.default_rng(1).integers(0, 2000, 5000))
    encoded = EliasFano.encode(numbers)
    assert 8 * len(encoded.to_bytes()) / len(numbers) < 2.2 + np.log2(
        numbers[-1] / len(numbers)
    )
    for start, stop in [(0, 1), (255, 257), (256, 512), (1000, 1000), (4999, 5000)]:
        assert encoded.select(start, stop).tolist() == numbers[start:stop].tolist()
    with pytest.raises(ValueError, match="descend"):
        EliasFano.encode([2, 1])


def test_token_files_round_trip_edge_cases_in_doc_id_order(
    spark, many_tasks, rows, vocabulary, plain_ids, tmp_path
):
    token_files.write_token_files(
        create_documents_df(spark, rows), str(tmp_path), vocabulary, shard_tokens=300
    )
    stored_df = token_files.read_token_files(spark, str(tmp_path))
    expected = [
        (row["doc_id"], token_ids_to_bytes(plain_ids(row["text"]))) for row in rows
    ]
    assert_same_rows(stored_df.select("doc_id", "ids"), expected)
    sorted_rows = collect_dicts(stored_df.drop("ids").orderBy("start"))
    assert [row["start"] for row in sorted_rows] == [
        0,
        *accumulate(row["n_tokens"] for row in sorted_rows),
    ][:-1]
    doc_ids = [row["doc_id"] for row in sorted_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))


def test_token_files_support_memory_mapping_and_random_access(
    spark, plain_ids, tmp_path
):
    texts = [prose(seed, 30) for seed in range(20)]
    token_files.write_token_files(
        create_documents_df(spark, make_document_rows(texts)),
        str(tmp_path),
        load_vocabulary(end_id=70_000),
    )
    [shard] = collect_dicts(token_files.read_manifest(spark, str(tmp_path)))
    expected = [[*plain_ids(text)[:-1], 70_000] for text in texts]
    assert np.memmap(tmp_path / f"{shard['name']}.ids", "<u4", "r").tolist() == sum(
        expected, []
    )
    assert (
        token_files.TokenShard(f"file:{tmp_path}/{shard['name']}")
        .read(7, 8)[1]
        .tolist()
        == expected[7]
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            create_documents_df(spark, []), str(tmp_path), load_vocabulary()
        )


def test_reader_ignores_files_from_failed_task_attempts(
    spark, vocabulary, tmp_path, monkeypatch
):
    write_shards = token_files._write_shards

    def fail_on_first_attempt(*args):
        yield from write_shards(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    monkeypatch.setattr(token_files, "_write_shards", fail_on_first_attempt)
    token_files.write_token_files(
        create_documents_df(spark, make_document_rows("abc")), str(tmp_path), vocabulary
    )
    assert len(list(tmp_path.glob("*.ids"))) == 2
    assert_same_rows(
        token_files.read_token_files(spark, str(tmp_path)).drop("ids"),
        [(0, 0, 2), (1, 2, 2), (2, 4, 2)],
    )


def test_token_files_round_trip_sample(spark, sample_dir, plain_ids):
    token_ids = {
        row["doc_id"]: plain_ids(row["text"])
        for row in read_parquet_rows(sample_dir, "documents")
    }
    starts = accumulate(
        (len(token_ids[doc_id]) for doc_id in sorted(token_ids)), initial=0
    )
    expected = [
        (
            doc_id,
            start,
            len(token_ids[doc_id]),
            crc32(token_ids_to_bytes(token_ids[doc_id])),
        )
        for doc_id, start in zip(sorted(token_ids), starts)
    ]
    assert_same_rows(queries.token_file_contents(spark, sample_dir), expected)
