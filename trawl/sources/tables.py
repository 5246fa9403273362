"""Declared schemas of the crawl tables and readers that enforce them.

Every table is read with its declared ``StructType``; nothing is inferred.
A table location is ``<base>/<name>.parquet`` (a file or a folder of part
files). Columns are pruned and filters pushed to the Parquet scan by Catalyst,
so readers return the full declared schema and callers select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FRONTIER = _struct(
    ("url", _S), ("status", _S), ("nextfetchdate", _TS), ("metadata", _S),
    ("bucket", _I), ("host", _S), ("depth", _I), ("claimed_at", _TS),
)
STATUS_EVENTS = _struct(("url", _S), ("status", _S), ("ts", _TS), ("seq", _L), ("stage", _S))
CAPTURES = _struct(
    ("capture_id", _L), ("url", _S), ("content", T.BinaryType()), ("text", _S),
    ("metadata", T.MapType(_S, T.ArrayType(_S))), ("http_status", _I), ("fetched_at", _TS),
)
FETCH_HISTORY = _struct(("fetch_id", _L), ("url", _S), ("fetched_at", _TS), ("http_status", _I), ("content_sha1", _S))
RENDERED = _struct(
    ("url", _S), ("html_content", _S),
    ("fetch_metadata", _struct(("status", _I), ("headers", T.MapType(_S, _S)), ("content_type", _S))),
    ("timestamp_ms", _L),
)
SEEDS = _struct(("url", _S), ("company_id", _S), ("submitted_at", _TS))
SITEMAPS = _struct(("url", _S), ("host", _S), ("body", _S))
ROBOTS = _struct(("url", _S), ("host", _S), ("body", _S))
URL_RULES = _struct(("position", _I), ("allow", _B), ("pattern", _S))
REWRITE_RULES = _struct(("position", _I), ("pattern", _S), ("replacement", _S))
DIAL_PLAN = _struct(
    ("region", _S), ("calling_code", _S), ("trunk_prefix", _S), ("min_len", _I), ("max_len", _I),
)
DOMAIN_SUFFIXES = _struct(("suffix", _S), ("kind", _S))
LANG_SAMPLES = _struct(("sample_id", _L), ("lang", _S), ("text", _S))

SCHEMAS: dict[str, T.StructType] = {
    "frontier": FRONTIER,
    "status_events": STATUS_EVENTS,
    "captures": CAPTURES,
    "fetch_history": FETCH_HISTORY,
    "rendered": RENDERED,
    "seeds": SEEDS,
    "sitemaps": SITEMAPS,
    "robots": ROBOTS,
    "url_rules": URL_RULES,
    "rewrite_rules": REWRITE_RULES,
    "dial_plan": DIAL_PLAN,
    "domain_suffixes": DOMAIN_SUFFIXES,
    "lang_samples": LANG_SAMPLES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_frontier(spark: SparkSession, location: str) -> DataFrame:
    """Scan a frontier snapshot (any Parquet location) with the declared schema."""
    return spark.read.schema(FRONTIER).parquet(location)
