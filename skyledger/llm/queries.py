"""Named queries, each of which runs one operator over a corpus directory and reports on every document.

The directory holds ``documents.parquet`` and, where a query needs them, ``labels.parquet`` and ``benchmark.parquet``.
Queries that train a model hold out one fold of the ids, so their output can also be used for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, crc32, length, sha2

from skyledger.llm import (
    boilerplate,
    decontamination,
    packing,
    quality_classifier,
    token_files,
)
from skyledger.llm.corpus import in_fold, read_table
from skyledger.llm.language_id import fit_identifier
from skyledger.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from skyledger.llm.quality_rules import apply_quality_rules
from skyledger.llm.repeated_substrings import remove_repeats
from skyledger.llm.tokenization import load_vocabulary
from skyledger.llm.toxicity import fit_toxicity
from skyledger.scratch import scratch_folder

# DuckDB reference query for boilerplate_lines, written for readability rather than scale.
BOILERPLATE_LINES_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS row_id, doc_id, source, text, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT row_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM numbered)
), spread AS (
    SELECT content FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 6
), remaining AS (
    SELECT row_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY number) AS cleaned
    FROM lines ANTI JOIN spread USING (content)
    GROUP BY row_id
)
SELECT doc_id, coalesce(len(parts), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_removed,
       CASE WHEN numbered.text IS NOT NULL THEN coalesce(cleaned, '') END AS text
FROM numbered LEFT JOIN remaining USING (row_id)
"""

# DuckDB reference query for benchmark_overlap, also written for readability rather than scale.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, item_id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, true, text FROM benchmark)
), places AS (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_id, item_id, is_item, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), phrases AS (
    SELECT DISTINCT item_id, ahead AS phrase FROM places WHERE is_item AND (place = 1 OR len(ahead) = 10)
), candidates AS (
    SELECT row_id, place, ahead[1:size] AS phrase
    FROM places JOIN (SELECT DISTINCT len(phrase) AS size FROM phrases) ON size <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT row_id, count(DISTINCT hit) AS words_hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT row_id, item_id, unnest(range(place, place + len(phrase))) AS hit
          FROM candidates JOIN phrases USING (phrase))
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text's probability of good quality with a quadratic discriminant, holding out one third."""
    held_out = in_fold(3, 1)
    features_df = quality_classifier.extract_features(
        read_table(spark, data_dir, "documents")
    )
    classifier = quality_classifier.fit_classifier(
        features_df, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.classify(features_df).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking pairs with at least 85% three-word shingle overlap."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basic counts for each text and whether it passes the weighted vote of the quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "probability")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each text is covered by previously seen 100-byte substrings, with a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language whose context tree compresses each text best, holding out one quarter."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = fit_identifier(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by six or more sources, returning each cleaned text and its removed line count."""
    return boilerplate.boilerplate_report(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each text is toxic from its abusive clauses, holding out one fifth."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    scored = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(documents)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "evidence"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token files, then read them back and summarise each document."""
    output_dir = scratch_folder(spark)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, load_vocabulary()
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each text are covered by benchmark 10-grams, and which items they match."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
