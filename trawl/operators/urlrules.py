"""URL hygiene: ordered rewrites, shape and rule filters, public-suffix domains.

Rule tables (rewrites, allow/deny patterns, suffixes) are small fixed inputs.
They are read once on the driver, size-checked, and compiled into a single
projection (a ``regexp_replace`` chain, one ``CASE`` over ``rlike``, a literal
lookup map), so the big side is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.functions.text import col_, strip_ws
from trawl.functions.urls import authority_host, has_authority, path_segments, url_part

# Rule tables are compiled into expressions; beyond this size use a join.
MAX_COMPILED_RULES = 10_000


def _collect_rules(rules: DataFrame, order: str, limit: int = MAX_COMPILED_RULES) -> list:
    rows = rules.orderBy(order).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"rule table has more than {limit} rows; it is meant to be a small fixed table")
    return rows


def rewrite_expr(url: Column, rules: list) -> Column:
    """Apply rewrite rules (rows with pattern, replacement) in order; $n inserts group n."""
    out = url
    for r in rules:
        out = F.regexp_replace(out, r["pattern"], r["replacement"])
    return out


def rewrite_urls(df: DataFrame, rules: DataFrame, url: str = "url", sort_query: bool = False) -> DataFrame:
    """Trim each url and apply the ordered rewrite rules; optionally sort query parameters."""
    rows = _collect_rules(rules, "position")
    rewritten = rewrite_expr(strip_ws(F.col(url)), rows)
    if sort_query:
        base = F.regexp_extract(rewritten, r"^([^?#]*)", 1)
        query = F.regexp_extract(rewritten, r"^[^?#]*\?([^#]*)", 1)
        frag = F.regexp_extract(rewritten, r"^[^#]*(#.*)?$", 1)
        params = F.array_sort(F.filter(F.split(query, "&"), lambda p: p != ""))
        rewritten = F.when(query != "", F.concat(base, F.lit("?"), F.array_join(params, "&"), frag)).otherwise(rewritten)
    return df.select(F.col(url).alias("url"), rewritten.alias("rewritten")).withColumn(
        "changed", F.col("rewritten") != F.col("url"))


def shape_reason(url: Column, max_length: int = 2048, max_repeat: int = 3) -> Column:
    """'too_long', 'repeated_segment' or null for an acceptable URL shape."""
    # longest run of equal segments after sorting; the lambda only reads its own arguments,
    # so the segment split runs once per url
    runs = F.aggregate(
        F.array_sort(path_segments(url)),
        F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).alias("run"), F.lit(0).alias("best")),
        lambda acc, s: F.struct(
            s.alias("prev"),
            F.when(acc["prev"] == s, acc["run"] + 1).otherwise(F.lit(1)).alias("run"),
            F.greatest(acc["best"], F.when(acc["prev"] == s, acc["run"] + 1).otherwise(F.lit(1))).alias("best")),
    )
    repeated = runs["best"] > max_repeat
    return F.when(F.length(url) > max_length, F.lit("too_long")).when(repeated, F.lit("repeated_segment"))


def filter_url_shape(df: DataFrame, url: str = "url", max_length: int = 2048, max_repeat: int = 3) -> DataFrame:
    r = shape_reason(F.col(url), max_length, max_repeat)
    return df.select(F.col(url).alias("url"), r.isNull().alias("accepted"), r.alias("reason"))


def rule_decision(url: Column, rules: list) -> tuple[Column, Column]:
    """(allowed, rule_position) of the first rule whose pattern matches the whole url."""
    allowed = F.lit(False)
    position = F.lit(None).cast("int")
    for r in reversed(rules):
        hit = F.regexp_like(url, F.lit(r"\A(?:" + r["pattern"] + r")\z"))
        allowed = F.when(hit, F.lit(bool(r["allow"]))).otherwise(allowed)
        position = F.when(hit, F.lit(int(r["position"]))).otherwise(position)
    return allowed, position


def filter_url_rules(df: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Decide each url (trimmed) with the ordered allow/deny rules; no match denies."""
    allowed, position = rule_decision(strip_ws(F.col(url)), _collect_rules(rules, "position"))
    return df.select(F.col(url).alias("url"), allowed.alias("allowed"), position.alias("rule_position"))


def url_filters(rules: DataFrame, max_length: int = 2048, max_repeat: int = 3):
    """A predicate builder: url passes shape and the allow/deny rules."""
    rows = _collect_rules(rules, "position")

    def accepted(url: Column) -> Column:
        allowed, _ = rule_decision(strip_ws(url), rows)
        return shape_reason(url, max_length, max_repeat).isNull() & allowed

    return accepted


# --------------------------------------------------------------------------
# hosts, public suffixes and registrable domains
# --------------------------------------------------------------------------

def clean_host(url: Column) -> Column:
    """Host of the trimmed url: lower-cased, no user info, port or trailing dot; null if none."""
    u = strip_ws(url)
    h = F.regexp_replace(authority_host(url_part(u, "authority")), r"\.+$", "")
    return F.when(has_authority(u) & (h != ""), h)


def _endings(host: Column) -> Column:
    """All dot-separated endings of a host, longest first."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(labels, i, n - i + 1), "."))


def with_domain(df: DataFrame, suffixes: DataFrame, host: str = "host") -> DataFrame:
    """Add ``suffix`` (longest matching public suffix) and ``domain`` (suffix plus one label).

    The suffix table is compiled into a literal lookup when small; otherwise
    the host endings are exploded and joined (a shuffle on the ending).
    """
    rows = suffixes.select("suffix").limit(MAX_COMPILED_RULES + 1).collect()
    h = F.col(host)
    if len(rows) <= MAX_COMPILED_RULES:
        known = F.array(*[F.lit(r["suffix"].lower()) for r in rows]) if rows else F.array().cast("array<string>")
        ends = _endings(h)
        idx = F.array_position(F.transform(ends, lambda e: F.array_contains(known, e)), True)
        out = df.withColumn("_idx", F.when(h.isNotNull() & (idx > 0), idx.cast("int")))
    else:
        keyed = df.withColumn("_rowid", F.monotonically_increasing_id())
        ex = keyed.select("_rowid", F.posexplode(_endings(h)).alias("_pos", "_end"))
        sfx = suffixes.select(F.lower("suffix").alias("_end")).distinct()
        best = ex.join(sfx, "_end").groupBy("_rowid").agg((F.min("_pos") + 1).cast("int").alias("_idx"))
        out = keyed.join(best, "_rowid", "left").drop("_rowid")
    labels = F.split(h, r"\.")
    i = F.col("_idx")
    suffix = F.when(i.isNotNull(), F.array_join(F.slice(labels, F.coalesce(i, F.lit(1)),
                                                        F.size(labels) - F.coalesce(i, F.lit(1)) + 1), "."))
    domain = F.when(i > 1, F.array_join(F.slice(labels, F.greatest(i - 1, F.lit(1)),
                                                 F.size(labels) - F.greatest(i - 1, F.lit(1)) + 1), "."))
    return out.withColumn("suffix", suffix).withColumn("domain", domain).drop("_idx")


def url_domains(df: DataFrame, suffixes: DataFrame, url: str = "url") -> DataFrame:
    hosts = df.select(F.col(url).alias("url"), clean_host(F.col(url)).alias("host"))
    return with_domain(hosts, suffixes).select("url", "host", "suffix", "domain")


def filter_scope(links: DataFrame, suffixes: DataFrame, same_host_only: bool = False,
                 same_domain_only: bool = False) -> DataFrame:
    """Tag links as staying on the source host/domain; optionally drop those that leave."""
    x = links.withColumn("src_host", clean_host(F.col("src_url"))).withColumn(
        "dst_host", clean_host(F.col("dst_url")))
    x = with_domain(x, suffixes, "src_host").withColumnRenamed("domain", "src_domain").drop("suffix")
    x = with_domain(x, suffixes, "dst_host").withColumnRenamed("domain", "dst_domain").drop("suffix")
    x = x.withColumn("same_host", F.coalesce(F.col("src_host") == F.col("dst_host"), F.lit(False)))
    x = x.withColumn("same_domain", F.coalesce(
        F.col("src_domain").isNotNull() & (F.col("src_domain") == F.col("dst_domain")), F.lit(False)))
    if same_host_only:
        x = x.filter("same_host")
    if same_domain_only:
        x = x.filter("same_domain")
    return x


def lower_host(url) -> Column:
    """Lower-cased authority without user info and port (for link graphs)."""
    u = strip_ws(col_(url))
    h = authority_host(url_part(u, "authority"))
    return F.when(has_authority(u) & (h != ""), h)


def canonical_urls(df: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """(url, canonical): the rewrite rules applied to the normalised url; rows without one are dropped."""
    from trawl.functions.urls import normalize_url

    rows = _collect_rules(rules, "position")
    n = normalize_url(F.col(url))
    return df.select(F.col(url).alias("url"), rewrite_expr(n, rows).alias("canonical")).filter(
        F.col("canonical").isNotNull())
