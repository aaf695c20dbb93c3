"""Typed access to JSON documents held as Spark variants.

Exchange payloads change shape from feed to feed (``b`` is a scalar in one feed
and an array in another, ``b`` and ``B`` are different members), so documents are
parsed once into a ``VARIANT`` and every field is read with a case-sensitive
path.  Each reader returns null instead of failing, so one bad message can never
stop a batch or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def parse_json(text: Column) -> Column:
    """Parse JSON text into a variant; null for null, cut-off or invalid text."""
    return F.try_parse_json(text)


def parse_whole_json(text: Column) -> Column:
    """Like :func:`parse_json`, but null too when other text follows the JSON value.

    Spark's parser stops after the first value.  Read as the first of exactly two
    members of an array, a text can't hold anything after its value.
    """
    end = "end of text"
    members = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{end}"]'))), "$", "array<variant>")
    whole = (F.size(members) == 2) & (F.try_variant_get(F.get(members, 1), "$", "string") == end)
    return F.when(whole, F.get(members, 0))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (``{}`` included), else false."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def json_type(v: Column, path: str) -> Column:
    """Type name of the member at ``path`` (``STRING``, ``BOOLEAN``, ``BIGINT`` ...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def raw_text(v: Column, path: str) -> Column:
    """The member as text: strings as they are, numbers as written, objects as JSON."""
    return F.try_variant_get(v, path, "string")


def text(v: Column, path: str) -> Column:
    """The member when it is a JSON string, else null."""
    return F.when(json_type(v, path) == F.lit("STRING"), raw_text(v, path))


def number(v: Column, path: str) -> Column:
    """A finite number given as a JSON number or as numeric text, else null.

    Texts such as ``""``, ``"-"``, ``"1.2.3"`` and ``"NaN"`` give null, as do
    booleans, objects and arrays.
    """
    d = raw_text(v, path).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(_INF)), d)


def integer(v: Column, path: str) -> Column:
    """A whole number given as a JSON integer or integer text, else null."""
    return raw_text(v, path).try_cast("bigint")


def boolean(v: Column, path: str) -> Column:
    """The member when it is a JSON boolean, else null (the text "true" is not)."""
    return F.when(json_type(v, path) == F.lit("BOOLEAN"), F.try_variant_get(v, path, "boolean"))


def array_size(v: Column, path: str) -> Column:
    """Number of entries of an array member; null when absent or not an array."""
    return F.array_size(F.try_variant_get(v, path, "array<variant>"))


def array_entries(v: Column, path: str) -> Column:
    """The entries of an array member as ``array<variant>``; null when not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def text_of(v: Column) -> Column:
    """A variant value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def boolean_of(v: Column) -> Column:
    """A variant value when it is a JSON boolean, else null."""
    return F.when(F.schema_of_variant(v) == F.lit("BOOLEAN"), F.variant_get(v, "$", "boolean"))


def number_of_text(t: Column) -> Column:
    """A finite number from the text of a JSON number or numeric string, else null."""
    d = t.try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(_INF)), d)
