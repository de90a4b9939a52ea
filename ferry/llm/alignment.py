"""Alignment of the tokens that two tokenizers make of the same text.

Both id lists are given their cumulative ends in bytes.  Ends that occur in both lists cut them into groups that cover
the same bytes, and at each such end the last token of either list is linked.  Over a corpus the links show which token
of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, compress, repeat
from operator import not_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.text import stored, table
from ferry.llm.tokens import BYTE_CHARS

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: A single space between two other characters.  No token of either kind reaches over it from the left.
_CUT = re.compile(r" (?<=\S )(?=\S)")
#: A worker keeps the alignment of this many distinct stretches of at most so many characters; then it starts afresh.
CACHED, CACHED_LENGTH = 400_000, 64


class Aligned(NamedTuple):
    """One stretch of text: its numbers of tokens and groups, its groups as text and its links as packed id pairs."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


class _Names:
    """Decimal ids, each with a mark behind it: ``,`` within a group, ``|`` between its two lists, ``;`` after it."""

    def __init__(self, ids: int):
        self.ids = ids
        self._texts = np.array([f"{i}{mark}" for mark in ",|;" for i in range(ids)], object)
        self._sizes = np.array([len(text) for text in self._texts])

    def join(self, marked: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of lists that end at ``ends``, without their last marks; ``marked`` is an id plus ``ids`` times its mark."""
        text, at = "".join(self._texts[marked].tolist()), np.append(0, np.cumsum(self._sizes[marked]))[np.append(0, ends)].tolist()
        return [text[start : max(start, end - 1)] for start, end in zip(at, at[1:])]


def align(a: Sequence[Sequence[int]], b: Sequence[Sequence[int]], a_sizes: np.ndarray, b_sizes: np.ndarray, width: int, names: _Names) -> Iterator[tuple]:
    """Groups and links of many stretches, each given as two id lists over the same bytes.

    ``a_sizes`` and ``b_sizes`` hold the bytes of every id.  A link is packed into one number: the first id times
    ``width``, plus the second.  The results are the fields of :class:`Aligned`.
    """
    n_a, n_b = (np.fromiter(map(len, lists), np.int64, len(lists)) for lists in (a, b))
    a_ids, b_ids = (np.fromiter(chain.from_iterable(lists), np.int64, int(n.sum())) for lists, n in ((a, n_a), (b, n_b)))
    a_stops, b_stops = np.cumsum(n_a), np.cumsum(n_b)
    _, a_last, b_last = np.intersect1d(np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids]), assume_unique=True, return_indices=True)
    links = (a_ids[a_last] * width + b_ids[b_last]).astype("<u4").tobytes()
    stops = np.searchsorted(a_last, a_stops)

    # Each group's first ids stand behind the second ids of all groups before it, and its second ids behind its first.
    a_marks, b_marks = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_marks[a_last], b_marks[b_last] = 1, 2
    marked = np.empty(len(a_ids) + len(b_ids), np.int64)
    marked[np.arange(len(a_ids)) + np.repeat(np.append(0, b_last[:-1] + 1)[: len(a_last)], np.diff(a_last, prepend=-1))] = a_ids + names.ids * a_marks
    marked[np.arange(len(b_ids)) + np.repeat(a_last + 1, np.diff(b_last, prepend=-1))] = b_ids + names.ids * b_marks

    at = [0, *(4 * stops).tolist()]
    pairs = [links[start:end] for start, end in zip(at, at[1:])]
    return zip(n_a.tolist(), n_b.tolist(), np.diff(stops, prepend=0).tolist(), names.join(marked, a_stops + b_stops), pairs)


def byte_level_tokens(path: str):
    """A byte-level BPE tokenizer file as an encoder of many texts, and the bytes of every id."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    byte_of = {char: byte for byte, char in enumerate(BYTE_CHARS)}
    entries = {i: bytes(byte_of[c] for c in text) if all(c in byte_of for c in text) else text.encode() for text, i in tokenizer.get_vocab().items()}
    return lambda texts: [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)], entries


def piece_tokens(path: str):
    """A sentencepiece model as an encoder of many texts, and the bytes of every id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    entries = {i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)}
    return lambda texts: model.encode(texts, num_threads=1), entries


class Aligner:
    """Aligns texts between a byte-level tokenizer file and a sentencepiece model.

    A text is cut at single spaces, where neither tokenizer can join what stands before and after, so that a stretch
    that was met before needs no work.  If some piece of the model does reach over such a space, texts stay whole.
    """

    def __init__(self, byte_level: str, pieces: str):
        self._encode_a, self._a = byte_level_tokens(byte_level)
        self._encode_b, self._b = piece_tokens(pieces)
        self._whole = any(b" " in entry.lstrip(b" ") for entry in self._b.values())
        self._known: dict[str, tuple | None] = {}
        self.width = len(self._b)
        self._a_sizes, self._b_sizes = (np.array([len(entries.get(i, b"")) for i in range(max(entries) + 1)]) for entries in (self._a, self._b))
        self._names = _Names(max(len(self._a_sizes), len(self._b_sizes)))

    def _new(self, stretches: list[str]) -> Iterator[tuple[str, tuple | None]]:
        spaced = [" " + text for text in stretches]
        a, b = self._encode_a(spaced), self._encode_b(stretches)
        same = [
            b"".join(map(self._a.__getitem__, x)) == raw and b"".join(map(self._b.__getitem__, y)) == raw for x, y, raw in zip(a, b, map(str.encode, spaced))
        ]
        yield from zip(compress(stretches, map(not_, same)), repeat(None))
        # Plain tuples of numbers and texts cost the garbage collector nothing, however many are kept.
        yield from zip(compress(stretches, same), align(list(compress(a, same)), list(compress(b, same)), self._a_sizes, self._b_sizes, self.width, self._names))

    def texts(self, texts: list[str]) -> Iterator[Aligned]:
        """Every text aligned as a whole; one whose bytes differ from those of either id list has no tokens."""
        cut = [[text] if self._whole else _CUT.split(text) for text in texts]
        if len(self._known) > CACHED:
            self._known.clear()
        known = self._known
        new = {part for parts in cut for part in parts if part not in known}
        new.discard("")
        known.update(self._new(list(new)))
        for text, parts in zip(texts, cut):
            aligned = [known[part] for part in parts] if text else [None]
            if None in aligned:
                yield Aligned(0, 0, 0, "", b"")
            else:
                n_a, n_b, n_groups, groups, links = zip(*aligned)
                yield Aligned(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links))
        for part in new:
            if len(part) > CACHED_LENGTH:
                del known[part]


def _align_rows(batches: Iterator[pa.RecordBatch], byte_level: str, pieces: str) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(byte_level, pieces)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            found = [
                x._replace(groups=hashlib.sha256(x.groups.encode()).hexdigest() if x.groups else "")
                for x in aligner.texts([text or "" for text in rows["_text"].to_pylist()])
            ]
            n_a, n_b, n_groups, digests, links = zip(*found)
            others = [name for name in rows.schema.names if name != "_text"]
            yield pa.record_batch(
                [*(rows[name] for name in others), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)),
                 pa.array(digests, pa.string()), pa.array(links, pa.binary())],
                [*others, "n_a", "n_b", "n_groups", "groups_sha256", "links"],
            )


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each link occurs in a partition; there are no more links than the vocabularies allow."""
    links, counts = np.zeros(0, "<u4"), np.zeros(0, np.int64)
    for batch in batches:
        new, n = np.unique(np.frombuffer(b"".join(batch["links"].to_pylist()), "<u4"), return_counts=True)
        links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), len(links)).astype(np.int64)
    yield pa.record_batch([pa.array(links.astype(np.int64)), pa.array(counts)], ["link", "n"])


def align_texts(docs: DataFrame, text: str = "text", byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align the tokens of every text between two tokenizers and compare its links with those of all texts.

    New columns: ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups_sha256`` (digest of ``a1,a2|b1;a3|b2,b3``),
    ``n_links``, ``n_best`` (links whose id pair occurs at least as often as any other pair with its second id) and
    ``count_sum`` (occurrences of each link's pair, summed up).  ``byte_level`` and ``pieces`` are paths, by default
    in the folder that ``TOKENIZER_DIR`` names.  Texts that are null or empty, or that a tokenizer does not give back
    byte for byte, have no tokens: their numbers are 0 and their digest is empty.  Repeated rows count each, other
    columns stay unless they have one of these names, and an empty table gives an empty result.

    The pair counts come to the session and go out to all tasks.  Of two tokens that end together one is the end of
    the other, so there are at most as many pairs as both vocabularies have bytes, less than a million here.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = {"byte_level": byte_level or os.path.join(folder, BYTE_LEVEL), "pieces": pieces or os.path.join(folder, PIECES)}
    new = "n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
    kept = [f for f in docs.schema if f.name not in (text, "n_a", "n_b", "n_groups", "groups_sha256", "links", "n_links", "n_best", "count_sum")]
    rows = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col(text).alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), new])
    aligned = stored(rows.mapInArrow(partial(_align_rows, **paths), schema), "aligned-tokens")

    per_pair = aligned.select("links").mapInArrow(_count_links, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    pairs, counts = per_pair["link"].to_numpy(), per_pair["n"].to_numpy()
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    width = len(piece_tokens(paths["pieces"])[1])
    highest = np.zeros(width, np.int64)
    np.maximum.at(highest, pairs % width, counts)
    sent = docs.sparkSession.sparkContext.broadcast((pairs.astype("<u4"), counts, counts == highest[pairs % width]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = sent.value
        for batch in batches:
            places = [np.searchsorted(known, np.frombuffer(links, "<u4")) for links in batch["links"].to_pylist()]
            sums = [[len(x) for x in places], [int(best[x].sum()) for x in places], [int(count[x].sum()) for x in places]]
            others = [name for name in batch.schema.names if name != "links"]
            yield pa.record_batch(
                [*(batch[name] for name in others), *(pa.array(x, pa.int64()) for x in sums)], [*others, "n_links", "n_best", "count_sum"]
            )

    return aligned.mapInArrow(compare, schema.removesuffix(", links binary") + ", n_links long, n_best long, count_sum long")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned tokens of every document between the byte-level and the piece vocabulary."""
    aligned = align_texts(table(spark, folder, "documents").select("doc_id", "text"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
