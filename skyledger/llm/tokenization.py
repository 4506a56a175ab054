"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.blocks import (
    from_byte_buffers,
    make_byte_table,
    to_byte_buffers,
    numbered,
    sizes_to_offsets,
    slice_texts,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODING_BYTES = 2 << 20
CACHE_BYTES = 32 << 20

VISIBLE = make_byte_table(rb"[!-~]")
SEPARATOR = make_byte_table(rb"[ \n]")
PUNCTUATION = make_byte_table(rb"[.,!?;:]")
ALPHANUMERIC = make_byte_table(rb"[0-9A-Za-z]")

# No whitespace character starts with any of these bytes.
WORD_START = make_byte_table(rb"[0-9A-Za-z\xC3-\xE0\xE4-\xF4]")

# Two-byte UTF-8 sequences for accented Latin and Cyrillic letters, excluding the multiplication and division signs.
LETTER_LEAD_BYTE = make_byte_table(rb"[\xC3-\xC9\xD0\xD1]")
LETTER_CONTINUATION_BYTE = make_byte_table(rb"[\x80-\x96\x98-\xB6\xB8-\xBF]")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, which is shipped to the executors, and its end-of-document token id."""

    definition: str
    end_id: int
    id_limit: int
    splits_at_words: bool


def load_vocabulary(path: str | None = None, end_id: int = 0) -> Vocabulary:
    """Load a tokenizer file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    id_limit = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    return Vocabulary(
        definition, end_id, id_limit, _is_plain_byte_level_bpe(json.loads(definition))
    )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by the end id.

    A byte-level tokenizer never merges across certain boundaries, such as the space before a word. Texts are split
    there, and each distinct piece is encoded once and cached, which is many times faster and gives identical ids.
    Other tokenizers encode whole texts. Invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(vocabulary.id_limit, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token offsets of the texts and their concatenated token ids."""
        offsets, token_ids = (
            self._by_pieces(texts)
            if self._vocabulary.splits_at_words
            else self._whole(texts)
        )
        return offsets + np.arange(len(offsets)), np.insert(
            token_ids, offsets[1:], self._vocabulary.end_id
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [self._joined_ids([text]) for text in _decode_texts(texts)]
        return sizes_to_offsets(
            [len(token_ids) for token_ids in ids_per_text]
        ), np.concatenate(ids_per_text)

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets, data = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _find_safe_splits(data.tobytes())
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        piece_ids, pieces = numbered(from_byte_buffers(boundaries, data))
        piece_offsets, encoded = to_byte_buffers(
            self._remembered(pieces).take(piece_ids)
        )
        return piece_offsets[
            np.searchsorted(boundaries, offsets)
        ] // TOKEN_ID_DTYPE.itemsize, encoded.view(TOKEN_ID_DTYPE)

    def _remembered(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each distinct piece, encoding any cache misses.

        A full cache evicts its newer half, since the older half holds the common words.
        """
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            older_half = slice(len(self._known) // 2)
            self._known, self._known_ids = (
                self._known[older_half],
                self._known_ids[older_half],
            )
        piece_indices = pc.index_in(self._known, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            piece_indices.is_valid()
        ).to_numpy()
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        new_ids = [
            self._piece_ids(cache_misses[rows])
            for rows in slice_texts(cache_misses, 4096)
        ]
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices)

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Encode all pieces in one call. Tokens have one character per byte, so their lengths give piece boundaries."""
        texts = _decode_texts(pieces)
        token_ids = self._joined_ids(texts)
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[token_ids]),
            to_byte_buffers(pa.array(texts))[0],
        )
        return from_byte_buffers(offsets * TOKEN_ID_DTYPE.itemsize, token_ids)

    def _joined_ids(self, texts: list[str]) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def make_encoder_provider(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a function that lazily creates one encoder per Python worker, so a stage's tasks reuse its cache."""
    encoder_holder = spark.sparkContext.broadcast([])

    def get_encoder() -> Encoder:
        if not encoder_holder.value:
            encoder_holder.value.append(Encoder(vocabulary))
        return encoder_holder.value[0]

    return get_encoder


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def _find_safe_splits(text: bytes) -> np.ndarray:
    """Flag the positions between adjacent bytes where the byte-level regex splits regardless of context."""

    def byte_mask(byte_table: bytes) -> np.ndarray:
        return np.frombuffer(text.translate(byte_table), bool)

    ends_letter = byte_mask(ALPHANUMERIC).copy()
    ends_letter[1:] |= (
        byte_mask(LETTER_LEAD_BYTE)[:-1] & byte_mask(LETTER_CONTINUATION_BYTE)[1:]
    )
    is_boundary = (
        byte_mask(VISIBLE)[:-1] & byte_mask(SEPARATOR)[1:]
        | ends_letter[:-1] & byte_mask(PUNCTUATION)[1:]
    )
    is_boundary[:-1] |= (np.frombuffer(text, np.uint8)[1:-1] == ord(" ")) & byte_mask(
        WORD_START
    )[2:]
    return is_boundary


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for plain byte-level BPE whose added tokens, such as ``<|name|>``, are unaffected by pre-splitting."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition.get("added_tokens", [])
        )
    )
