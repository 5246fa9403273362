"""JSON-LD items as column expressions (``try_parse_json`` and Variant access).

Each page's ``application/ld+json`` scripts become an array of item texts:
an object gives one item, an array gives one item per element that is an
object, anything else (including invalid JSON) gives none; ``@graph`` is not
entered. Item texts keep their source key order, which Variant objects do
not, so key order always comes from ``json_object_keys`` on the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trawl.functions.text import strip_ws

LD_TYPE = "application/ld+json"


def _kind(v: Column) -> Column:
    """'OBJECT', 'ARRAY', 'STRING', a number type name, or null."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def items_of_script(text: Column) -> Column:
    """Item texts (array<string>) of one script body."""
    v = F.try_parse_json(text)
    k = _kind(v)
    obj = F.array(F.get(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>"), 0))
    # A string element can hold the text of an object, so kinds come from the parsed array.
    elements = F.arrays_zip(F.from_json(text, "array<string>").alias("text"), F.transform(vlist(v), _kind).alias("kind"))
    arr = F.transform(F.filter(elements, lambda e: e["kind"] == "OBJECT"), lambda e: e["text"])
    found = F.when(k == "OBJECT", obj).when(k == "ARRAY", arr)
    return F.coalesce(F.filter(found, lambda item: item.isNotNull()), F.array().cast("array<string>"))


def page_items(page: str = "page") -> Column:
    """All JSON-LD item texts of a page, in document order."""
    scripts = F.filter(F.col(f"{page}.scripts"), lambda s: F.lower(strip_ws(s["type"])) == LD_TYPE)
    return F.flatten(F.transform(scripts, lambda s: items_of_script(s["text"])))


def field(item_json: Column, key: str) -> Column:
    """Variant value of one top-level key (null when absent)."""
    return F.try_variant_get(F.try_parse_json(item_json), "$", "map<string,variant>")[key]


def vstring(v: Column) -> Column:
    """A Variant's text when it is a string or a number; null otherwise."""
    k = _kind(v)
    return F.when(k == "STRING", F.try_variant_get(v, "$", "string")).when(
        k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL"),
        F.try_variant_get(v, "$", "string"))


def vname(v: Column) -> Column:
    """The string ``name`` of an object Variant; null otherwise."""
    return F.when(_kind(v) == "OBJECT", F.try_variant_get(v, "$.name", "string"))


def vlist(v: Column) -> Column:
    """Elements of an array Variant (array<variant>); null when not an array."""
    return F.when(_kind(v) == "ARRAY", F.try_variant_get(v, "$", "array<variant>"))


def string_or_name(v: Column) -> Column:
    """Text of a string or number, else the name of an object."""
    return F.coalesce(vstring(v), vname(v))


def item_type(item_json: Column) -> Column:
    """@type when a string, the first string of a list, else null."""
    t = field(item_json, "@type")
    first_str = F.get(F.filter(F.coalesce(vlist(t), F.array().cast("array<variant>")),
                               lambda e: _kind(e) == "STRING"), 0)
    return F.coalesce(F.when(_kind(t) == "STRING", F.try_variant_get(t, "$", "string")),
                      F.try_variant_get(first_str, "$", "string"))


def keys_matching(item_json: Column, predicate) -> Column:
    """Top-level keys of an item, in source order (deduplicated), kept by ``predicate``."""
    return F.filter(F.array_distinct(F.coalesce(F.json_object_keys(item_json), F.array().cast("array<string>"))),
                    predicate)


def values_of_keys(item_json: Column, predicate) -> Column:
    """Variant values (in key order) of the keys kept by ``predicate``."""
    m = F.try_variant_get(F.try_parse_json(item_json), "$", "map<string,variant>")
    return F.transform(keys_matching(item_json, predicate), lambda k: m[k])


def strings_of(v: Column) -> Column:
    """A string value as one element, or the strings of a list (array<string>)."""
    lst = F.transform(F.coalesce(vlist(v), F.array().cast("array<variant>")), vstring)
    one = F.when(_kind(v) == "STRING", F.array(F.try_variant_get(v, "$", "string")))
    return F.filter(F.coalesce(one, lst), lambda s: s.isNotNull())
