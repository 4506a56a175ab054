"""Binary token files for training, with Elias-Fano encoded document boundaries.

A folder contains shards ordered by ``doc_id`` and a Parquet ``manifest`` that lists them. Each shard has two files:

* ``NAME.ids``: the concatenated little-endian token ids of its documents, two bytes each if the vocabulary fits
  and four otherwise. There is no header, so a trainer can memory-map it directly.
* ``NAME.index``: a header, the document boundaries, and the doc ids as offsets from the first one. Both sequences
  are Elias-Fano encoded, which takes about two bytes per document instead of sixteen for 64-bit tables.
"""

import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from skyledger.llm.blocks import (
    from_byte_buffers,
    rebatch_by_bytes,
    sizes_to_offsets,
    slice_by_size,
)
from skyledger.llm.corpus import doc_id, text_bytes
from skyledger.llm.elias_fano import EliasFano
from skyledger.llm.tokenization import (
    ENCODING_BYTES,
    TOKEN_ID_DTYPE,
    Encoder,
    Vocabulary,
    make_encoder_provider,
)
from skyledger.scratch import Workspace
from skyledger.sources import folders

SHARD_TOKENS = 1 << 26
READ_TOKENS = 1 << 20
MAGIC = b"EFTOKEN1"

# Magic number, bytes per token id, and first doc_id.
HEADER_FORMAT = "<8sBq"


class TokenShard:
    """Random-access reader for one shard, given its fully qualified path without the file extension."""

    def __init__(self, location: str) -> None:
        self._store, self._path = folders.get_arrow_filesystem(location)
        with self._store.open_input_file(f"{self._path}.index") as file:
            index = file.read()
        magic, self._id_bytes, self._first_doc_id = struct.unpack_from(
            HEADER_FORMAT, index
        )
        if magic != MAGIC:
            raise ValueError(f"{location}.index is not the index of a token shard")
        self.boundaries, offset = EliasFano.from_bytes(
            index, struct.calcsize(HEADER_FORMAT)
        )
        self._doc_id_gaps, _ = EliasFano.from_bytes(index, offset)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def doc_ids(self) -> pa.Array:
        """Return the id of each document, with nulls last."""
        non_null_ids = (
            self._doc_id_gaps.select(0, len(self._doc_id_gaps)).astype(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the boundaries and concatenated token ids of the documents in ``[start, stop)``."""
        bounds = self.boundaries.select(start, stop + 1).astype(np.int64)
        token_offset = int(bounds[0])
        n_tokens = int(bounds[-1] - bounds[0])
        with self._store.open_input_file(f"{self._path}.ids") as file:
            data = file.read_at(
                n_tokens * self._id_bytes, token_offset * self._id_bytes
            )
        return bounds, np.frombuffer(data, f"<u{self._id_bytes}", n_tokens)


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each row, append the end id, and write shards of about ``shard_tokens`` to a new or empty folder.

    Rows are sorted by ``doc_id`` with nulls last and ties broken by a hash of the text. Duplicates are kept. A null
    or empty text encodes to just the end id. Each task attempt uses unique file names and only successful attempts
    are listed in the manifest, so orphaned files from a lost executor are never read.
    """
    spark = documents.sparkSession
    if folders.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    root = folders.qualify_path(spark, folders.ensure_folder(spark, folder))
    sorted_documents = documents.select(doc_id(), text_bytes()).orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    id_bytes = 2 if vocabulary.id_limit <= 1 << 16 else 4
    write_partition = partial(
        _write_shards,
        root,
        make_encoder_provider(spark, vocabulary),
        id_bytes,
        shard_tokens,
    )
    with Workspace() as workspace:
        shards = workspace.store(
            sorted_documents.mapInArrow(
                write_partition,
                "task long, name string, n_documents long, n_tokens long",
            )
        )
        _with_start_offsets(shards).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per shard: ``name``, ``n_documents``, ``n_tokens`` and ``start`` (its global token offset)."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global offset ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""
    shards = read_manifest(spark, folder).select("name", "start")
    n_partitions = max(
        1, min(shards.count(), 4 * spark.sparkContext.defaultParallelism)
    )
    read_partition = partial(_read_shards, folders.qualify_path(spark, folder))
    return shards.repartition(n_partitions).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add ``start`` using a two-level prefix sum, so the single-partition window only sees one row per write task."""

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - col("n_tokens")

    task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("n_tokens"))
    task_offsets = task_totals.select(
        "task", sum_preceding_tokens(Window.orderBy("task")).alias("base")
    )
    start = col("base") + sum_preceding_tokens(
        Window.partitionBy("task").orderBy("name")
    )
    return shards.join(task_offsets, "task").select(
        "name", "n_documents", "n_tokens", start.alias("start")
    )


def _write_shards(
    root: str,
    encoder: Callable[[], Encoder],
    id_bytes: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = folders.get_arrow_filesystem(root)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    blocks = rebatch_by_bytes(batches, min(ENCODING_BYTES, shard_tokens))
    for shard_index, first_block in enumerate(blocks):
        name = f"shard-{partition_id:07d}-{shard_index:05d}-{attempt_id}"
        doc_ids = []
        lengths = []
        n_tokens = 0
        with filesystem.open_output_stream(f"{base_path}/{name}.ids") as file:
            for block in chain([first_block], blocks):
                offsets, token_ids = encoder().encode(block["text"])
                file.write(token_ids.astype(f"<u{id_bytes}"))
                doc_ids.append(np.array(block["doc_id"].drop_null()))
                lengths.append(np.diff(offsets))
                n_tokens += len(token_ids)
                if n_tokens >= shard_tokens:
                    break
        boundaries = sizes_to_offsets(np.concatenate(lengths))
        with filesystem.open_output_stream(f"{base_path}/{name}.index") as file:
            file.write(_serialise_index(id_bytes, boundaries, np.concatenate(doc_ids)))
        manifest_entry = {
            "task": partition_id,
            "name": name,
            "n_documents": len(boundaries) - 1,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _serialise_index(
    id_bytes: int, boundaries: np.ndarray, doc_ids: np.ndarray
) -> bytes:
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    sequences = (
        EliasFano.encode(values).to_bytes()
        for values in (boundaries, doc_ids - first_doc_id)
    )
    return struct.pack(HEADER_FORMAT, MAGIC, id_bytes, first_doc_id) + b"".join(
        sequences
    )


def _read_shards(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(f"{root}/{manifest_entry['name']}")
        doc_ids = shard.doc_ids()
        for rows in slice_by_size(
            np.diff(shard.boundaries.select(0, len(shard) + 1)), READ_TOKENS
        ):
            bounds, token_ids = shard.read(rows.start, rows.stop)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[rows],
                    "start": manifest_entry["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": from_byte_buffers(
                        (bounds - bounds[0]) * TOKEN_ID_DTYPE.itemsize,
                        token_ids.astype(TOKEN_ID_DTYPE),
                    ),
                }
            )
