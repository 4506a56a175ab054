"""Helpers for building small test corpora. All generated text is synthetic."""

from collections.abc import Iterable
from functools import cache
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row doc_rank text_hash node root score label features counts votes removed removed_chars site line start ids
    piece_id shard kept segment component_id clauses verdict n_words a.b
""".split()


@cache
def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()

    def generate_word() -> str:
        return "".join(
            syllables[int(digit, 16)] for digit in f"{rng.randrange(vocabulary):x}"
        )

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(words)
    ).strip()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_document_rows(texts: Iterable[str | None], first_id: int = 0) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "source": f"site{doc_id}"}
        for doc_id, text in enumerate(texts, first_id)
    ]


def odd_rows() -> list[dict]:
    """Return edge-case rows: null, blank, multibyte and very long text, duplicates, and shared, null or extreme IDs."""
    article = prose(1, 120)
    texts = [
        None,
        "",
        " \t\n\n",
        "x",
        "Ab  aB\x0bab",
        "été ÉTÉ 日本語 \U0001f600\x00 \x00",
        "a" * 20_000,
        "ha " * 400,
    ]
    rows = make_document_rows(
        [
            *texts,
            article,
            article.upper(),
            replace_random_words(article, 1, 1),
            prose(2, 180_000),
        ]
    )
    rows += [{"doc_id": 50, "text": prose(3, 80)}] * 3 + [
        {"doc_id": 51, "text": None}
    ] * 2
    rows += [{"doc_id": 60, "text": prose(seed, 70)} for seed in (4, 5)]
    rows += [{"doc_id": None, "text": text} for text in (None, article, prose(6, 60))]
    return rows + [
        {"doc_id": -(2**63), "text": prose(7, 60)},
        {"doc_id": 2**63 - 1, "text": prose(7, 61)},
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a three-partition DataFrame from the rows, with extra columns to expose column name collisions."""
    df = spark.createDataFrame(
        pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA)
    ).repartition(3)
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_text_bytes(row: dict) -> bytes:
    return (row["text"] or "").encode()
