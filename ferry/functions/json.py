"""JSON helpers that stay inside the JVM as Column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text timestamps in payloads come as '2026-10-03 12:34:56.123456+00' or in
# ISO form '2026-12-12T02:05:26.111914+00:00'; both name their offset.
_HAS_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)$"


#: The parser gives up on texts of over 20 million characters unless told otherwise.
WHOLE_TEXTS = {"maxStringLen": str(2**31 - 1)}


def trimmed(c: Column | str) -> Column:
    """Text without the white space that JSON allows around a value."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\n\r"))


def is_json_object(c: Column | str) -> Column:
    """True when the text, trimmed, is one well-formed JSON object and nothing else; keys may repeat.

    The parser stops after the first value, so the text is read as the only item of a list, which shows what
    follows it; the second list catches text that closes the first one itself.
    """
    text = trimmed(c)
    alone = lambda opened, closed: F.json_array_length(F.concat(F.lit(opened), text, F.lit(closed))) == 1
    starts = text.startswith("{") & ~text.rlike(r"^\{\s*'")
    return F.coalesce(starts & alone("[", "]") & alone("[[", "]]"), F.lit(False))


def text_timestamp(c: Column | str) -> Column:
    """Parse a text timestamp into an instant; text without an offset is read as UTC; bad text gives null.

    A cast parses every ISO-like form with or without 'T' and any offset
    style, without the exception cost of trying several patterns.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    return F.when(t.rlike(_HAS_OFFSET), t.try_cast("timestamp")).otherwise(F.concat(t, F.lit("Z")).try_cast("timestamp"))


def text_date(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(c, "yyyy-MM-dd")


def digits_to_long(c: Column | str) -> Column:
    """A bookmark position given as a JSON integer or a string of digits, as BIGINT."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def compact_key(parsed: Column, key_columns: list[str]) -> Column:
    """Render key values as compact JSON of the key columns in order, e.g. {"id":7}.

    ``parsed`` is a struct whose fields are VARIANT values of the key columns
    (see :func:`key_variants`).  A missing or null key value gives null.
    """
    parts = []
    ok = F.lit(True)
    for i, name in enumerate(key_columns):
        v = parsed[name]
        ok = ok & v.isNotNull() & ~F.is_variant_null(v)
        prefix = ("{" if i == 0 else ",") + json.dumps(name) + ":"
        parts += [F.lit(prefix), F.to_json(v)]
    parts.append(F.lit("}"))
    return F.when(ok, F.concat(*parts))


def key_variants(json_text: Column, names: list[str]) -> Column:
    """Parse only the named top-level fields of a JSON object, each as VARIANT."""
    schema = ", ".join(f"`{n}` variant" for n in dict.fromkeys(names))
    return F.from_json(json_text, schema, WHOLE_TEXTS)
