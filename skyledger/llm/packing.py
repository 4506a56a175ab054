"""Pack tokenised documents into as few training sequences as possible, splitting only those that exceed capacity."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from skyledger.llm import bin_completion
from skyledger.llm.blocks import (
    from_byte_buffers,
    rebatch_by_bytes,
    parent_indices,
    concat_ranges,
)
from skyledger.llm.corpus import doc_id, disable_broadcast, text_bytes
from skyledger.llm.tokenization import (
    ENCODING_BYTES,
    TOKEN_ID_DTYPE,
    Encoder,
    Vocabulary,
    make_encoder_provider,
)
from skyledger.operators.keyed import union_by_name
from skyledger.scratch import Workspace, materialise

SEQUENCE_TOKENS = 2048
PIECES_PER_SEARCH = 50_000
STEPS_PER_PIECE = 200
WELL_FILLED_RATIO = 0.98
PLACEMENT_SCHEMA = "piece_id long, length long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.

    Each document ends with the end token, so a null or empty text is one token long. Documents longer than
    ``capacity`` are split into full-length pieces, with any remainder in the first piece. ``ids`` holds token ids as
    little-endian uint32, and a sequence is the concatenation of its pieces' ids in ``offset`` order, without gaps.
    Duplicate rows are each packed.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    encoder = make_encoder_provider(documents.sparkSession, vocabulary)
    tokenized = documents.select(doc_id(), text_bytes()).mapInArrow(
        partial(_tokenize_and_split, encoder, capacity), schema
    )
    pieces = materialise(
        tokenized.withColumn("piece_id", monotonically_increasing_id())
    )
    return pieces.join(
        disable_broadcast(place_pieces(pieces, capacity).drop("length")), "piece_id"
    ).drop("piece_id")


def place_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_search: int = PIECES_PER_SEARCH,
    passes: int = 3,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each unique ``piece_id`` with a ``length`` from 1 to ``capacity``.

    Every piece starts in its own sequence. Each pass hash-partitions the underfilled sequences into groups of about
    ``pieces_per_search`` pieces, which avoids skew on common lengths, and repacks each group with bin completion.
    Well-filled sequences are then finalised, so the next pass combines the few remaining ones across groups.
    This repeats until a pass has a single group or the ``passes`` limit is reached.
    """
    initial_placements = pieces.selectExpr(
        "piece_id", "length", "piece_id AS sequence_id", "0L AS offset"
    )
    placements = initial_placements.withColumn("is_full", col("length") == capacity)
    completed = []

    def repack(group: pa.Table) -> pa.Table:
        return _repack(group, capacity)

    with Workspace() as workspace:
        for _ in range(passes):
            completed.append(placements.filter("is_full"))
            underfilled = placements.filter(~col("is_full"))
            num_groups = underfilled.count() // pieces_per_search + 1
            partitioned = underfilled.withColumn(
                "search", pmod(xxhash64("sequence_id", lit(len(completed))), num_groups)
            )
            placements = workspace.store(
                partitioned.groupBy("search").applyInArrow(
                    repack, f"{PLACEMENT_SCHEMA}, is_full boolean"
                )
            )
            if num_groups == 1:
                break
        return materialise(union_by_name([*completed, placements]).drop("is_full"))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine ``pack_documents`` output into one row per ``sequence_id``, with its ``ids`` and piece ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences = pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _tokenize_and_split(
    encoder: Callable[[], Encoder], capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, ENCODING_BYTES):
        offsets, ids = encoder().encode(batch["text"])
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // capacity)
        doc_index = parent_indices(piece_counts)
        piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        start = np.maximum(
            0,
            token_counts[doc_index]
            - (piece_counts[doc_index] - piece_index) * capacity,
        )
        bounds = np.append(offsets[doc_index] + start, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": np.diff(bounds),
                "ids": from_byte_buffers(bounds * TOKEN_ID_DTYPE.itemsize, ids),
            }
        )


def _repack(group: pa.Table, capacity: int) -> pa.Table:
    """Repack the group only if that reduces its sequence count. Each sequence takes the id of its first piece."""
    group = group.drop_columns("search").sort_by("piece_id")
    lengths = group["length"].to_pylist()
    bins = bin_completion.pack(
        lengths, capacity, STEPS_PER_PIECE * max(len(lengths), 1000)
    )
    if len(bins) >= len(group["sequence_id"].unique()):
        return group
    piece_ids_by_length = defaultdict(list)
    for piece_id, length in zip(group["piece_id"].to_pylist(), lengths):
        piece_ids_by_length[length].append(piece_id)
    rows = []
    for piece_lengths in bins:
        sequence_id = piece_ids_by_length[piece_lengths[0]][-1]
        offset = 0
        is_full = sum(piece_lengths) >= WELL_FILLED_RATIO * capacity
        for length in piece_lengths:
            rows.append(
                (
                    piece_ids_by_length[length].pop(),
                    length,
                    sequence_id,
                    offset,
                    is_full,
                )
            )
            offset += length
    return pa.table([list(column) for column in zip(*rows)], schema=group.schema)
