"""Attribute extraction from dump lines that each hold one XML element."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# One element: a name, quoted attributes (values may hold '>'), then '/>' or a closing tag.
COMPLETE_ELEMENT = r"""^\s*<[A-Za-z_][\w:.-]*(\s+[^\s=<>"'/]+\s*=\s*("[^"]*"|'[^']*'))*\s*(/>|>.*</[A-Za-z_][\w:.-]*\s*>)\s*$"""


def complete_element(value: Column) -> Column:
    """True for a line holding one opening element that is closed on the same line.

    The XML declaration, bare open or close tags of the enclosing document and
    rows cut off mid-attribute fail this test; a quoted attribute value may
    contain ``>``.
    """
    return value.rlike(COMPLETE_ELEMENT)


def element_attributes(value: Column, names: list[str]) -> Column:
    """Struct of the named attributes as unescaped strings; absent ones are null.

    The element name is ignored. Values keep their surrounding spaces and
    their text: ``007`` stays ``007`` and an empty attribute stays empty.
    """
    # The prefix keeps child elements of the same name apart from attributes; the cast renames by position
    fields = lambda prefix: T.StructType([T.StructField(prefix + n, T.StringType()) for n in names])
    parsed = F.from_xml(value, fields("_"), {"attributePrefix": "_", "ignoreSurroundingSpaces": "false",
                                        "mode": "PERMISSIVE", "excludeAttribute": "false"})
    return F.when(complete_element(value), parsed.cast(fields("")))


def integer_text(text: Column, to: str = "bigint") -> Column:
    """Cast text holding an integer (no surrounding spaces); other text gives null."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(to))
