"""Strict reading of stored API responses and storage notifications.

Spark's JSON functions accept single quotes and text after the value, spell
numbers anew (``0.0005`` becomes ``5.0E-4``) and read a string that holds a list
as that list. Bodies are therefore parsed once, in Arrow batches, into typed
columns with what the jobs need. Strings are decoded, numbers keep their
literal text, null is NULL, and anything nested deeper stays JSON text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

#: Characters of bodies whose parsed values are held at once; they take many times the room of their text.
HELD = 1_000_000
_TEXTS = pa.map_(pa.string(), pa.string())
_RESPONSE = pa.struct([("header", _TEXTS), ("results", pa.list_(_TEXTS))])
_NOTIFICATION = pa.list_(pa.struct([(name, pa.string()) for name in ("bucket", "object_key", "sequencer", "event_time")]))


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse_strict(body: str | None) -> tuple[bool, object]:
    """Whether ``body`` is valid JSON throughout, and its value with numbers as their literal text."""
    try:
        return True, json.loads(body, parse_float=str, parse_int=str, parse_constant=_refuse)
    except (TypeError, ValueError, RecursionError):
        return False, None


def _text(value: object) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return text.encode("utf-8", "replace").decode()


def _texts(value: object) -> list[tuple[str, str | None]] | None:
    """An object's keys and values as texts, in order; anything else is NULL."""
    return [(_text(k), _text(v)) for k, v in value.items()] if isinstance(value, dict) else None


def parse_response(body: str | None) -> dict | None:
    """``header`` and ``results`` of a response; ``None`` if the body is not valid JSON.

    ``results`` is NULL unless it is a list. An element that is not an object is
    a NULL record.
    """
    valid, value = parse_strict(body)
    if not valid:
        return None
    value = value if isinstance(value, dict) else {}
    results = value.get("results")
    return {"header": _texts(value.get("header")), "results": list(map(_texts, results)) if isinstance(results, list) else None}


def parse_notification(body: str | None) -> list[dict] | None:
    """Bucket, key, sequencer and time of each record; ``None`` without a list of ``Records``.

    Records are read one by one: an odd one has NULLs and spares the others.
    """
    value = parse_strict(body)[1]
    records = value.get("Records") if isinstance(value, dict) else None
    if not isinstance(records, list):
        return None
    inner = lambda x, name: x.get(name) if isinstance(x, dict) else None
    found = []
    for record in records:
        s3 = inner(record, "s3")
        fields = inner(inner(s3, "bucket"), "name"), inner(inner(s3, "object"), "key"), inner(inner(s3, "object"), "sequencer")
        found.append(dict(zip(("bucket", "object_key", "sequencer", "event_time"), map(_text, (*fields, inner(record, "eventTime"))))))
    return found


def _parsed(batches: Iterator[pa.Array], parse: Callable, kind: pa.DataType) -> Iterator[pa.Array]:
    """Values of all bodies in order, handed on in pieces of about ``HELD`` characters."""
    for bodies in batches:
        values, size = [], 0
        for body in bodies:
            text = body.as_py()
            values.append(parse(text))
            size += len(text or "")
            if size >= HELD:
                yield pa.array(values, kind)
                values, size = [], 0
        if values:
            yield pa.array(values, kind)


@F.arrow_udf(from_arrow_type(_RESPONSE))
def _response(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _parsed(bodies, parse_response, _RESPONSE)


@F.arrow_udf(from_arrow_type(_NOTIFICATION))
def _notification(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _parsed(bodies, parse_notification, _NOTIFICATION)


def response(col: str) -> Column:
    """Column form of :func:`parse_response`."""
    return _response(F.col(col))


def notification(col: str) -> Column:
    """Column form of :func:`parse_notification`."""
    return _notification(F.col(col))
