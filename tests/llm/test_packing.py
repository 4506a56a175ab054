from collections import defaultdict
from functools import cache
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np

from skyledger.llm import bin_completion, packing, queries
from tests.llm.support import create_documents_df, read_parquet_rows
from tests.support import assert_same_rows, collect_dicts


@cache
def fewest_bins(sizes, capacity, rooms=()):
    """Return the minimum number of bins by trying every assignment of items to bins."""
    if not sizes:
        return len(rooms)
    candidates = [
        (*rooms[:i], free_space - sizes[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_bins(sizes[1:], capacity, tuple(sorted(residuals)))
        for residuals in candidates
        if min(residuals) >= 0
    )


def generate_triplet_sizes(seed, num_bins, capacity=1000):
    """Generate triplets of sizes that each fill a bin exactly, a known hard case for best fit."""
    rng = Random(seed)
    pairs = [
        (rng.randrange(380, 490), rng.randrange(251, 260)) for _ in range(num_bins)
    ]
    return [size for pair in pairs for size in (*pair, capacity - sum(pair))]


def reference_pieces(rows, tokenize, capacity):
    for row in rows:
        token_ids = np.array(tokenize(row["text"]), "<u4")
        starts = [
            0,
            *range((len(token_ids) - 1) % capacity + 1, len(token_ids), capacity),
        ]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(token_ids, starts[1:]))
        ):
            yield row["doc_id"], piece_index, start, len(piece), piece.tobytes()


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for row in collect_dicts(packed_df.select("sequence_id", "offset", "length")):
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


def test_bin_completion_finds_optimum_missed_by_best_fit():
    rng, num_improved = Random(1), 0
    for _ in range(600):
        sizes = [
            rng.randrange(4, rng.choice([13, 13, 25])) for _ in range(rng.randrange(11))
        ]
        sizes.sort(reverse=True)
        bins = bin_completion.pack(sizes, 24, max_steps=10**6)
        assert sorted(sum(bins, ()), reverse=True) == sizes and all(
            sum(items) <= 24 for items in bins
        )
        assert (
            bin_completion.lower_bound(sizes, 24)
            <= len(bins)
            == fewest_bins(tuple(sizes), 24)
        )
        num_improved += len(bins) < len(bin_completion.best_fit_decreasing(sizes, 24))
    assert num_improved > 5


def test_zero_step_budget_falls_back_to_best_fit():
    sizes = generate_triplet_sizes(1, 12)
    assert (
        len(bin_completion.pack(sizes, 1000, 0))
        == len(bin_completion.best_fit_decreasing(sizes, 1000))
        > 12
    )
    assert len(bin_completion.pack(sizes, 1000, 10**6)) == 12


def test_search_improves_on_best_fit_when_step_budget_is_exhausted():
    rng = Random(3)
    sizes = [rng.randrange(200, 600) for _ in range(2000)]
    bins = bin_completion.pack(sizes, 2048, max_steps=200_000)
    assert sorted(sum(bins, ())) == sorted(sizes) and max(map(sum, bins)) <= 2048
    assert len(bins) < 0.99 * len(bin_completion.best_fit_decreasing(sizes, 2048))


def test_partitioning_overhead_is_under_one_sequence_per_search(spark):
    rng = Random(2)
    lengths = [
        min(2048, int(rng.lognormvariate(6.2, 0.8)) + 1) for _ in range(4000)
    ] + [300] * 2000
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "piece_id long, length long"
    )
    packed_df = packing.place_pieces(pieces_df, pieces_per_search=500)
    assert_same_rows(packed_df.select("piece_id", "length"), enumerate(lengths))
    unpartitioned_count = len(bin_completion.best_fit_decreasing(lengths, 2048))
    single_pass_count = validate_and_count_sequences(
        packing.place_pieces(pieces_df, pieces_per_search=500, passes=1), 2048
    )
    assert (
        validate_and_count_sequences(packed_df, 2048)
        < single_pass_count
        < unpartitioned_count + len(lengths) // 500
    )


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(
    spark, rows, vocabulary, plain_ids
):
    pieces_df = packing.pack_documents(
        create_documents_df(spark, rows), vocabulary, capacity=128
    )
    assert_same_rows(
        pieces_df.drop("sequence_id", "offset"), reference_pieces(rows, plain_ids, 128)
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(packing.assemble_sequences(pieces_df))
    }
    assert validate_and_count_sequences(pieces_df, 128) == len(sequences)
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in collect_dicts(pieces_df)
    )


def test_packing_sample_uses_no_more_sequences_than_best_fit(
    spark, sample_dir, plain_ids
):
    rows = read_parquet_rows(sample_dir, "documents")
    expected = [
        (*metadata, crc32(token_bytes))
        for *metadata, token_bytes in reference_pieces(rows, plain_ids, 2048)
    ]
    pieces_df = queries.packed_pieces(spark, sample_dir)
    assert_same_rows(pieces_df.drop("sequence_id", "offset"), expected)
    assert validate_and_count_sequences(pieces_df, 2048) <= len(
        bin_completion.best_fit_decreasing([row[3] for row in expected], 2048)
    )
