"""Byte-level BPE encoding and decoding with a rank file, through a sentencepiece model built from it.

Each byte is written as one printable character, so that a rank file becomes the piece list of a BPE model:
the piece with the lower rank has the higher score, and merges happen in the order of the ranks.  The model is
serialised here from the vocabulary alone; nothing is trained.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.text import table

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Splits a text into the parts that are encoded separately: contractions, letters, digits, signs, white space.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A worker keeps the ids of this many distinct parts; then it starts afresh.
CACHED_PARTS = 1_000_000
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The character that stands for each byte: itself where it prints, else one from 256 on.
BYTE_CHARS = [chr(b if b in _PRINTED else 256 + sum(x not in _PRINTED for x in range(b))) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file in the order of their ranks, which must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def model_bytes(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks; the unknown piece follows the last rank.

    Field numbers are those of the public model format: pieces 1 (text 1, score 2, type 3), trainer settings 2
    (model type 3, ids of special pieces 40 to 43), normaliser settings 3 (name 1, dummy prefix 3, extra white
    space 4, escaped white space 5).
    """
    written = ["".join(BYTE_CHARS[b] for b in piece).encode() for piece in pieces]
    out = [_field(1, _field(1, text) + _field(2, -float(rank)) + _field(3, 1)) for rank, text in enumerate(written)]
    out.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    none = (1 << 64) - 1
    out.append(_field(2, _field(3, 2) + _field(40, len(pieces)) + b"".join(_field(n, none) for n in (41, 42, 43))))
    out.append(_field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)))
    return b"".join(out)


class _Parts(dict):
    """The ids of each part that was met, as bytes; a new part is encoded when it is first asked for."""

    def __init__(self, pieces: list[bytes]):
        import sentencepiece

        self._whole = {piece: rank for rank, piece in enumerate(pieces)}
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(pieces))
        self._chars = dict(enumerate(BYTE_CHARS))

    def __missing__(self, part: str) -> bytes:
        raw = part.encode()
        rank = self._whole.get(raw)
        ids = self._model.encode(raw.decode("latin-1").translate(self._chars)) if rank is None else (rank,)
        self[part] = out = struct.pack(f"<{len(ids)}I", *ids)
        return out


class ByteBPE:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, pieces: list[bytes], pattern: str = PATTERN, cached: int = CACHED_PARTS):
        import regex

        self._pieces = np.array(pieces, dtype=object)
        self._split = regex.compile(pattern)
        self._parts = _Parts(pieces)
        self._cached = cached

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if len(self._parts) > self._cached:
            self._parts.clear()
        if len(text) < 1 << 20:
            return b"".join(map(self._parts.__getitem__, self._split.findall(text)))
        return b"".join(self._parts[match.group()] for match in self._split.finditer(text))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self._pieces[np.frombuffer(ids, "<u4")])


def _encode(batches: Iterator[pa.RecordBatch], pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
    coder = ByteBPE(pieces)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            ids = [coder.encode(text.as_py() or "") for text in rows["text"]]
            decoded = [hashlib.sha256(coder.decode(x)).hexdigest() for x in ids]
            yield pa.record_batch(
                [*(rows[name] for name in rows.schema.names if name != "text"), pa.array(ids, pa.binary()), pa.array(decoded)],
                [*(name for name in rows.schema.names if name != "text"), "ids", "decoded_sha256"],
            )


def encode_texts(docs: DataFrame, text: str = "text", ranks: str | None = None) -> DataFrame:
    """Token ids of every text, and the digest of the bytes that they decode to.

    Other columns stay, except ``text`` and any already called ``ids`` or ``decoded_sha256``.  ``ids`` holds
    little-endian unsigned 32-bit integers.  A null text is encoded like an empty one, to no ids.  ``ranks`` is
    the path of a rank file, by default the many-language one in the folder that ``TOKENIZER_DIR`` names; the
    session reads it once and sends it, some 300 KB, with the tasks.
    """
    pieces = read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in (text, "text", "ids", "decoded_sha256")]
    rows = docs.select(*kept, F.col(text).alias("text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"), "ids binary", "decoded_sha256 string"])
    return rows.mapInArrow(partial(_encode, pieces=pieces), schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    encoded = encode_texts(table(spark, folder, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256"
    )
