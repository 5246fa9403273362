"""Column expressions that take URLs apart without a Python round trip.

``parse_url`` rejects URLs with spaces and other dirt that a crawl frontier
is full of, so URLs are split with one anchored regular expression instead:
scheme, authority, path, query and fragment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trawl.functions.text import col_, strip_ws

URL_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
#: The host in the authority, which may follow user info, of a URL that ``URL_RE`` takes apart.
HOST_RE = r"^[A-Za-z][A-Za-z0-9+.\-]*+://(?:[^@/?#]*+@)?(\[[^\]/?#]*+\]|[^:/?#]*+)[^/?#]*+[^?#]*+(?:\?[^#]*+)?(?:#.*)?$"
_PART = {"scheme": 1, "authority": 2, "path": 3, "query": 4, "fragment": 5}


def url_part(c, part: str) -> Column:
    """One part of a URL ('' when absent); the URL should already be trimmed."""
    return F.regexp_extract(col_(c), URL_RE, _PART[part])


def has_authority(c) -> Column:
    """URL has the shape scheme://authority with a non-empty authority."""
    return F.regexp_like(col_(c), F.lit(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+"))


def authority_host(authority) -> Column:
    """Host of an authority: lower-cased, without user info and port."""
    a = F.lower(col_(authority))
    return F.regexp_extract(a, r"^(?:[^@]*@)?(\[[^\]]*\]|[^:]*)", 1)


def host_of(c, unknown: str | None = None, trailing_dot: bool = False) -> Column:
    """Host of a (trimmed) URL, or ``unknown`` when it has no scheme://authority."""
    h = F.lower(F.regexp_extract(strip_ws(col_(c)), HOST_RE, 1))
    if trailing_dot:
        h = F.regexp_replace(h, r"\.+$", "")
    return F.coalesce(F.nullif(h, F.lit("")), F.lit(unknown))


def normalize_url(c) -> Column:
    """Normalized http(s) URL, or null for anything else.

    Lower-cases scheme and authority, drops :80 on http and :443 on https,
    turns an empty path into '/', drops the fragment and keeps path and query
    exactly. Applying it twice changes nothing.
    """
    u = strip_ws(col_(c))
    scheme = F.lower(url_part(u, "scheme"))
    raw_auth = F.lower(url_part(u, "authority"))
    auth = (
        F.when((scheme == "http") & raw_auth.endswith(":80"),
               F.substring(raw_auth, F.lit(1), F.length(raw_auth) - 3))
        .when((scheme == "https") & raw_auth.endswith(":443"),
              F.substring(raw_auth, F.lit(1), F.length(raw_auth) - 4))
        .otherwise(raw_auth)
    )
    path = url_part(u, "path")
    path = F.when(path == "", F.lit("/")).otherwise(path)
    query = url_part(u, "query")
    ok = F.regexp_like(u, F.lit(URL_RE)) & scheme.isin("http", "https") & (raw_auth != "")
    return F.when(ok, F.concat(scheme, F.lit("://"), auth, path, query))


def document_id(company_id, norm_url) -> Column:
    """Lower-case hex SHA-1 of '<company or empty>|<normalized url>'."""
    n = col_(norm_url)
    return F.when(n.isNotNull(), F.sha1(F.concat(F.coalesce(col_(company_id), F.lit("")), F.lit("|"), n)))


def path_segments(c) -> Column:
    """Non-empty path segments of a URL (path = after the authority, up to ? or #)."""
    u = col_(c)
    path = F.when(has_authority(u), url_part(u, "path")).otherwise(
        F.regexp_extract(u, r"^([^?#]*)", 1))
    return F.filter(F.split(path, "/"), lambda s: s != "")


# RFC 3986 appendix B: scheme, authority, path, query and fragment, each with
# a "defined" marker group (1, 3, 6, 8) because an empty part differs from an
# absent one.
REF_RE = r"(?s)^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"


def _ref(c: Column, group: int) -> Column:
    return F.regexp_extract(c, REF_RE, group)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4, as a fold over the path segments."""
    absolute = path.startswith("/")
    segs = F.split(path, "/", -1)
    body = F.when(absolute, F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))).otherwise(segs)
    stack = F.aggregate(
        body,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(s == ".", acc)
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    stack = F.when(last.isin(".", ".."), F.concat(stack, F.array(F.lit("")))).otherwise(stack)
    joined = F.array_join(stack, "/")
    return F.when(absolute, F.concat(F.lit("/"), joined)).otherwise(joined)


def resolve_url(base, ref) -> Column:
    """Resolve ``ref`` against ``base`` by RFC 3986 section 5.2.2 (strict)."""
    b, r = col_(base), col_(ref)
    b_scheme, b_auth_def, b_auth, b_path, b_query_def, b_query = (
        _ref(b, 2), _ref(b, 3), _ref(b, 4), _ref(b, 5), _ref(b, 6), _ref(b, 7))
    r_scheme_def, r_scheme, r_auth_def, r_auth, r_path, r_query_def, r_query, r_frag_def, r_frag = (
        _ref(r, 1), _ref(r, 2), _ref(r, 3), _ref(r, 4), _ref(r, 5), _ref(r, 6), _ref(r, 7), _ref(r, 8), _ref(r, 9))
    merged = F.when((b_auth_def != "") & (b_path == ""), F.concat(F.lit("/"), r_path)).otherwise(
        F.concat(F.regexp_extract(b_path, r"^(.*/)?[^/]*$", 1), r_path))
    has_scheme = r_scheme_def != ""
    has_auth = r_auth_def != ""
    scheme = F.when(has_scheme, r_scheme).otherwise(b_scheme)
    auth_def = F.when(has_scheme | has_auth, r_auth_def).otherwise(b_auth_def)
    auth = F.when(has_scheme | has_auth, r_auth).otherwise(b_auth)
    path = (
        F.when(has_scheme | has_auth, remove_dot_segments(r_path))
        .when(r_path == "", b_path)
        .when(r_path.startswith("/"), remove_dot_segments(r_path))
        .otherwise(remove_dot_segments(merged))
    )
    use_base_query = ~has_scheme & ~has_auth & (r_path == "") & (r_query_def == "")
    query_def = F.when(use_base_query, b_query_def).otherwise(r_query_def)
    query = F.when(use_base_query, b_query).otherwise(r_query)
    out = F.concat(
        F.when(scheme != "", F.concat(scheme, F.lit(":"))).otherwise(F.lit("")),
        F.when(auth_def != "", F.concat(F.lit("//"), auth)).otherwise(F.lit("")),
        path,
        F.when(query_def != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        F.when(r_frag_def != "", F.concat(F.lit("#"), r_frag)).otherwise(F.lit("")),
    )
    return F.when(b.isNotNull() & r.isNotNull(), out)
