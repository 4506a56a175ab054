"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which contains
``documents``, ``labels`` and ``benchmark`` as Parquet. Every stage except the last preserves all input columns.
Null text is treated as empty, null ids and sources are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyledger.llm import (
    boilerplate,
    decontamination,
    near_duplicates,
    packing,
    quality_classifier,
)
from skyledger.llm.corpus import read_table
from skyledger.llm.tokenization import load_vocabulary
from skyledger.scratch import Workspace, materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the corpus's labelled documents and drop the documents it rejects."""
    features_df = quality_classifier.extract_features(
        read_table(spark, sf_dir, "documents")
    )
    return quality_classifier.fit_classifier(
        features_df, read_table(spark, sf_dir, "labels")
    ).accepted(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``. No document is dropped.

    Widely copied articles are left intact, so the next stage can keep one copy instead of this stage emptying them all.
    All other documents have their boilerplate removed, even if that leaves them empty.
    """
    cleaned_df = boilerplate.remove_boilerplate(docs, spare_copies=True)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into 2,048-token sequences. Returns one row per chunk, with its token ids and position."""
    return packing.pack_documents(docs, load_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materialising each stage's output as Parquet in the shared scratch directory."""
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace() as workspace:
        docs = workspace.store(
            filter_stages[0](spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for stage in filter_stages[1:]:
            docs = workspace.advance(docs, stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))
