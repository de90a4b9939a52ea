r"""Chat formatting: records of many layouts become turns, and turns become marked-up training text.

A record's fingerprint is a hash of its nested field paths.  It selects one of the declared layouts, whose SQL
expression picks the turns out of the record.  The template then writes a conversation as::

    <turn>user
    text</turn>
    <turn>assistant
    text</turn>

Inside roles and texts a backslash follows every backslash and every ``<`` that stands before ``turn`` or ``/turn``, so
that no text can open or close a turn, and :func:`parse` gives back exactly what was written.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(\\|<(?=/?turn))"
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<turn>(.*?)\n(.*?)</turn>\n", re.S)
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where records with these field paths keep their turns.

    ``turns`` is a SQL expression over the JSON text ``record`` that gives an array of structs of ``role`` and ``text``.
    """

    name: str
    paths: tuple[str, ...]
    turns: str

    @property
    def fingerprint(self) -> str:
        return fingerprint(set(self.paths))


#: The parser gives up on texts of over 20 million characters unless told otherwise.
_WHOLE = "map('maxStringLen', '2147483647')"


def _messages(name: str, role: str, text: str) -> str:
    return (
        f"transform(from_json(record, '{name} array<struct<`{role}`:string,`{text}`:string>>', {_WHOLE}).{name},"
        f" m -> named_struct('role', m.`{role}`, 'text', m.`{text}`))"
    )


def _field(name: str) -> str:
    return f"from_json(record, '`{name}` string', {_WHOLE}).`{name}`"


def _pair(question: str, answer: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {question}), named_struct('role', 'assistant', 'text', {answer}))"


LAYOUTS = (
    Layout("turn", ("role", "text"), f"array(from_json(record, 'role string, text string', {_WHOLE}))"),
    Layout("messages", ("messages", "messages[].role", "messages[].content"), _messages("messages", "role", "content")),
    Layout("conversations", ("conversations", "conversations[].from", "conversations[].value"), _messages("conversations", "from", "value")),
    Layout("prompt", ("prompt", "response"), _pair(_field("prompt"), _field("response"))),
    Layout("completion", ("prompt", "completion"), _pair(_field("prompt"), _field("completion"))),
    Layout("instruction", ("instruction", "output"), _pair(_field("instruction"), _field("output"))),
    Layout(
        "instruction with input", ("instruction", "input", "output"),
        _pair(f"concat_ws('\\n\\n', {_field('instruction')}, nullif({_field('input')}, ''))", _field("output")),
    ),
)
#: Other names of roles, and the ones they stand for.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Nested field paths of a JSON value; ``[]`` stands for the items of an array."""
    if isinstance(value, dict):
        for name, inner in value.items():
            at = f"{path}.{name}" if path else name
            yield at
            yield from field_paths(inner, at)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _fingerprint_of(record: str | None) -> str | None:
    try:
        return fingerprint(set(field_paths(json.loads(record))))
    except (TypeError, ValueError, RecursionError):
        return None


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Replace the JSON text in column ``record`` by ``layout``, the layout's name, and ``turns``, an array of role and text.

    Records that are null, not JSON or of an unknown layout have null in both, and stay.  Names in ``ROLES`` become
    the roles that they stand for.  Columns called ``layout`` or ``turns`` are replaced.
    """
    records = records.drop("layout", "turns", "_shape")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = pa.array([_fingerprint_of(x.as_py()) for x in batch["record"]], pa.string())
            yield pa.record_batch([*batch.columns, shapes], [*batch.schema.names, "_shape"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema), "_shape string"])
    turns, name = F.lit(None).cast("array<struct<role:string,text:string>>"), F.lit(None).cast("string")
    for layout in layouts:
        fits = F.col("_shape") == layout.fingerprint
        turns, name = F.when(fits, F.expr(layout.turns)).otherwise(turns), F.when(fits, F.lit(layout.name)).otherwise(name)
    role = lambda x: F.coalesce(*(F.when(x["role"] == other, F.lit(meant)) for other, meant in ROLES.items()), x["role"])
    return (
        records.mapInArrow(run, schema).withColumns({"layout": name, "turns": turns})
        .withColumn("turns", F.transform("turns", lambda x: F.struct(role(x).alias("role"), x["text"].alias("text"))))
        .drop("record", "_shape")
    )


def _escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1\\")


def _plain(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Role and text of every turn, and from where to where its text stands in the formatted conversation."""
    for m in _TURN.finditer(formatted):
        yield _ESCAPED.sub(lambda x: "\n" if x[1] == "n" else x[1], m[1]), _plain(m[2]), m.start(2), m.end(2)


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the written turns of each conversation and note where the trained texts stand."""
    for batch in batches:
        texts, masks = [], []
        for turns in batch["turns"]:
            at, pieces, mask = 0, [], []
            for turn in turns:
                start, written = at + turn["before"].as_py(), turn["written"].as_py()
                at += len(written)
                pieces.append(written)
                if turn["role"].as_py() == TRAINED_ROLE:
                    mask.append({"start": start, "end": at - len("</turn>\n")})
            texts.append("".join(pieces))
            masks.append(mask)
        yield pa.record_batch(
            [batch["conversation"], pa.array(texts, pa.string()), pa.array(masks, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["conversation", "formatted", "loss"],
        )


def format_conversations(records: DataFrame) -> DataFrame:
    """``(conversation, formatted, loss)``: every conversation as marked-up text.

    ``records`` holds ``conversation`` (a whole number), ``position`` (the record's place in it, null last) and
    ``record`` (JSON text of any declared layout).  ``loss`` lists from where to where, in code points, the texts of
    assistant turns stand.  Null roles and texts are written as empty ones; records at the same position follow each
    other by role and text, repeated ones each; a conversation without any usable record has an empty text.  An empty
    table gives an empty result.
    """
    turns = canonical_turns(records.select("conversation", "position", "record")).select(
        "conversation", "position", F.posexplode_outer("turns").alias("place", "turn")
    )
    role = F.regexp_replace(_escaped(F.col("turn.role")), "\n", r"\\n")
    opened = F.concat(F.lit("<turn>"), role, F.lit("\n"))
    written = F.when(F.col("turn").isNotNull(), F.struct(
        F.col("position").isNull().alias("unplaced"), F.col("position"), F.col("place"), F.col("turn.role").alias("role"),
        F.concat(opened, _escaped(F.col("turn.text")), F.lit("</turn>\n")).alias("written"), F.length(opened).alias("before"),
    ))
    whole = turns.groupBy("conversation").agg(F.array_sort(F.collect_list(written)).alias("turns"))
    return whole.mapInArrow(_join, "conversation long, formatted string, loss array<struct<start:long,end:long>>")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, formatted, loss in zip(*(batch[i].to_pylist() for i in range(3))):
            turns, trained, chars, n = hashlib.sha256(), hashlib.sha256(), 0, 0
            for role, text, _, _ in parse(formatted):
                turns.update(f"{role}\n{text}\n".encode())
                n += 1
            for span in loss:
                text = _plain(formatted[span["start"] : span["end"]])
                trained.update(text.encode())
                chars += len(text)
            rows.append((conversation, n, turns.hexdigest(), chars, trained.hexdigest(), len(formatted)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.record_batch([pa.array(column) for column in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())], names)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given by turn and describe each as it reads back from the formatted text.

    ``conversations`` holds ``conv_id, turn, role, text``.  Returns the turns' number and digest, length and digest of
    the text under the loss mask, and the length of the formatted text.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    records = conversations.select(F.col("conv_id").cast("long").alias("conversation"), F.col("turn").alias("position"), record.alias("record"))
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(records).mapInArrow(_digests, schema)
