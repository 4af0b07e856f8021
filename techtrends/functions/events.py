"""Field extraction from raw repository-event lines.

Each line is parsed once into a VARIANT; every field is then a path lookup on
that value, and the routing rules work on the fields found. A variant tells a
missing path (SQL NULL) from a JSON ``null`` leaf (a variant null), which the
routing rules need.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

PULL_REQUEST_TYPES = ("pullrequestevent", "pullrequestreviewcommentevent")
PUSH_TYPE = "pushevent"

BASE_LANG_PATH = "$.payload.pull_request.base.repo.language"
HEAD_LANG_PATH = "$.payload.pull_request.head.repo.language"
FORK_LANG_PATH = "$.payload.forkee.language"

_END_OF_LINE = "end of the event line"
_INTEGER_TEXT = r"^-?[0-9]+\z"


def parse_object(value: Column) -> Column:
    """The line as a VARIANT when it is exactly one JSON object, else null.

    The parser stops after the first value and would accept what follows it.
    The line is therefore parsed as the first of two array elements: only when
    it is one whole value does the second one come out as written here, with no third.
    The object stays in that array, since taking it out would copy all of it. The
    functions below take paths within the object.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END_OF_LINE}"]')))
    whole = ((F.try_variant_get(pair, "$[1]", "string") == _END_OF_LINE)
             & F.variant_get(pair, "$[2]", "variant").isNull())
    return F.when(value.rlike(r"^\s*\{") & whole, pair)


def _in_array(path: str) -> str:
    """``path`` within the object as a path within the array that :func:`parse_object` gives."""
    return f"$[0]{path.removeprefix('$')}"


def text_at(v: Column, path: str) -> Column:
    """String at ``path``; null when the path is missing or holds JSON null."""
    return F.try_variant_get(v, _in_array(path), "string")


def long_at(v: Column, path: str) -> Column:
    """64-bit integer at ``path``; null when missing, null or not a number."""
    return F.try_variant_get(v, _in_array(path), "bigint")


def has_path(v: Column, path: str) -> Column:
    """True when every step of ``path`` exists; a JSON null leaf counts as present."""
    return F.variant_get(v, _in_array(path), "variant").isNotNull()


def is_text_at(v: Column, path: str) -> Column:
    """True when ``path`` holds a JSON string; false for anything else and when it is missing."""
    kind = F.schema_of_variant(F.variant_get(v, _in_array(path), "variant"))
    return F.coalesce(kind == F.lit("STRING"), F.lit(False))


def integer_at(v: Column, path: str) -> Column:
    """An integer or a string holding one at ``path``, as BIGINT; else null."""
    text = text_at(v, path)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def event_type(v: Column) -> Column:
    return text_at(v, "$.type")


def route_of(type_: Column, reason: Column) -> Column:
    """Route name of a parsed line: ``lang``, ``commit``, ``discard`` or ``error``.

    ``type_`` is its :func:`event_type` and ``reason`` its :func:`error_reason`.
    Types are compared ignoring case; any non-null type other than the
    pull-request and push types is discarded.
    """
    kind = F.lower(type_)
    return (F.when(reason.isNotNull(), F.lit("error"))
            .when(kind.isin(*PULL_REQUEST_TYPES), F.lit("lang"))
            .when(kind == PUSH_TYPE, F.lit("commit"))
            .otherwise(F.lit("discard")))


def error_reason(is_object: Column, type_: Column, repo_id: Column, has_langs: Column,
                 size: Column, created_at: Column) -> Column:
    """Why a parsed line is quarantined, or null when it is routable or discarded.

    Takes the fields already read from the line; ``has_langs`` says that both
    language paths exist.
    """
    kind = F.lower(type_)
    lang_ok = repo_id.isNotNull() & has_langs
    commit_ok = repo_id.isNotNull() & size.isNotNull() & created_at.isNotNull()
    return (F.when(~is_object, F.lit("bad_json"))
            .when(type_.isNull(), F.lit("no_type"))
            .when(kind.isin(*PULL_REQUEST_TYPES) & ~lang_ok, F.lit("missing_field"))
            .when((kind == PUSH_TYPE) & ~commit_ok, F.lit("missing_field")))
