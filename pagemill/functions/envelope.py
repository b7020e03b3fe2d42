"""Reading a search-API page envelope from raw body bytes.

A body is parsed once into a VARIANT.  A readable envelope is valid UTF-8
JSON with an array at ``collection.items``; every hit stays a VARIANT element
(and JSON text where kept) until the hit rules parse it.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NOT_JSON = "not_json"
NO_ITEMS = "no_items"


def body_variant(body: Column) -> Column:
    """The body as a VARIANT, null unless it is one valid UTF-8 JSON document.

    The parser stops after the first document, so the body is read as the
    first element of an array whose closing element must follow at once.  Of
    a repeated key the last value counts, which is a setting of the session."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = body.cast("string")
    closed = F.when(F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))))
    elements = F.array(F.try_variant_get(closed, "$", "array<variant>"))
    whole = lambda x: (F.size(x) == 2) & (F.try_variant_get(F.get(x, 1), "$", "string") == "end")
    return F.get(F.transform(elements, lambda x: F.when(whole(x), F.get(x, 0))), 0)


def items(envelope: Column) -> Column:
    """``collection.items`` as ``array<variant>``, null when absent or not an array."""
    return F.try_variant_get(envelope, "$.collection.items", "array<variant>")


def envelope_problem(envelope: Column, found: Column | None = None) -> Column:
    """Null for a readable envelope, else ``not_json`` or ``no_items``.

    The envelope, and its items in ``found`` if they are read anyway, should be
    columns of their own; Spark runs an expression again for every use."""
    return (
        F.when(envelope.isNull(), F.lit(NOT_JSON))
        .when((items(envelope) if found is None else found).isNull(), F.lit(NO_ITEMS))
    )


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def total_hits(envelope: Column) -> Column:
    """``collection.metadata.total_hits`` when it is a JSON integer, else null."""
    value = F.try_variant_get(envelope, "$.collection.metadata.total_hits", "variant")
    is_integer = _json_type(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(is_integer, F.try_variant_get(value, "$", "bigint"))


def next_link(envelope: Column) -> Column:
    """``href`` of the first element of ``collection.links`` whose rel is ``next``."""
    links = F.try_variant_get(envelope, "$.collection.links", "array<variant>")
    nexts = F.filter(links, lambda l: F.try_variant_get(l, "$.rel", "string") == F.lit("next"))
    return F.try_variant_get(F.get(nexts, 0), "$.href", "string")
