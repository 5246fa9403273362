"""Page content: decoding, admission, the single parse, and text extraction.

The flow for every page job is
``captures -> decode_bodies -> admit_pages -> page_elements -> column work``.
Only decoding (for arbitrary charsets) and the parse cross into Python, each
once per page, on Arrow batches. Project and filter *before* the parse:
Catalyst cannot push anything through ``mapInArrow``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.session import spread
from trawl.functions.text import collapse_ws, is_blank, strip_ws, word_count

MAX_CLEAN_CHARS = 900_000
MAX_HTML_CHARS = 1_000_000
PARSED_AT_ONCE = 8
CHARSET_KEYS = ("charset", "parse.charset", "parse.Content-Encoding", "Content-Encoding", "Content-Type")

_S = T.StringType()
_B = T.BooleanType()
_I = T.IntegerType()


def _st(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAGE_SCHEMA = _st(
    ("lang", _S),
    ("titles", T.ArrayType(_S)),
    ("h1s", T.ArrayType(_S)),
    ("metas", T.ArrayType(_st(("name", _S), ("property", _S), ("itemprop", _S),
                              ("http_equiv", _S), ("content", _S), ("value", _S)))),
    ("links", T.ArrayType(_st(("rel", _S), ("href", _S)))),
    ("anchors", T.ArrayType(_S)),
    ("scripts", T.ArrayType(_st(("type", _S), ("text", _S)))),
    ("props", T.ArrayType(_st(("tag", _S), ("itemprop", _S), ("content", _S),
                              ("datetime", _S), ("text", _S)))),
    ("nodes", T.ArrayType(_st(("text", _S), ("body", _B), ("scoped", _B)))),
    ("segments", T.ArrayType(_st(("text", _S), ("chars", _I), ("link_chars", _I), ("boiler", _B),
                                 ("tabular", _B), ("scoped", _B), ("body", _B)))),
    ("addresses", T.ArrayType(_S)),
    ("blocks", T.ArrayType(_S)),
)


def first_meta(key: str, metadata: str = "metadata") -> Column:
    """First value of a multi-valued metadata key (null when absent)."""
    return F.get(F.col(metadata)[key], 0)


# --------------------------------------------------------------------------
# decode_bodies
# --------------------------------------------------------------------------

_DECODED = _st(("charset", _S), ("html", _S), ("invalid", _B))


def _decode_udf():
    @F.pandas_udf(_DECODED)
    def decode_batch(content: pd.Series, labels: pd.Series) -> pd.DataFrame:
        from trawl.functions.charsets import decode

        out = [decode(b, list(lab) if lab is not None else []) for b, lab in zip(content, labels)]
        return pd.DataFrame(out, columns=["charset", "html", "invalid"])

    # Otherwise a later filter on the text would be moved before this step and decode every page a second time.
    return decode_batch.asNondeterministic()


def decode_bodies(captures: DataFrame, keep=("url",)) -> DataFrame:
    """Bytes to text with the declared charset, defaulting to UTF-8.

    Tries the metadata keys charset, parse.charset, parse.Content-Encoding,
    Content-Encoding and Content-Type in order (first value of each): the text
    after ``charset=``, else the whole value. The first label naming a known
    text codec wins. Invalid sequences become U+FFFD and set ``invalid``.
    Columns: capture_id, *keep, charset, html, invalid.
    """
    labels = [first_meta(k) for k in CHARSET_KEYS]
    dec = _decode_udf()(F.col("content"), F.array(*labels))
    return spread(captures).select(
        "capture_id", *keep, dec.alias("d")
    ).select("capture_id", *keep, "d.charset", "d.html", "d.invalid")


# --------------------------------------------------------------------------
# admit_pages
# --------------------------------------------------------------------------

def admit_pages(decoded: DataFrame, html: str = "html", content_type: str = "content_type", limited: bool = True) -> DataFrame:
    """Gate decoded pages before extraction.

    reason, first that applies: empty_html, non_html_content (a content type is
    present and names neither html nor xml), content_not_html_like (no '<'),
    too_large (over 1,000,000 chars). Admitted rows get ``clean``: the html
    without NUL characters, cut to 900,000 chars; ``html_chars`` is the length
    before cutting and ``truncated`` whether it was cut. With ``limited`` false,
    pages of any length are admitted whole.
    """
    h = F.col(html)
    ct = F.lower(F.col(content_type))
    n = F.length(h)
    reason = (
        F.when(h.isNull() | F.regexp_like(h, F.lit(r"(?U)^\s*$")), F.lit("empty_html"))
        .when(~is_blank(ct) & ~ct.contains("html") & ~ct.contains("xml"), F.lit("non_html_content"))
        .when(~h.contains("<"), F.lit("content_not_html_like"))
        .when(F.lit(limited) & (n > MAX_HTML_CHARS), F.lit("too_large"))
    )
    no_nul = F.regexp_replace(h, "\u0000", "")
    cut_off = F.substring(no_nul, 1, MAX_CLEAN_CHARS) if limited else no_nul
    return (
        decoded.withColumn("reason", reason)
        .withColumn("clean", F.when(F.col("reason").isNull(), cut_off))
        .withColumn("html_chars", n.cast("int"))
        .withColumn("truncated", F.when(F.col("reason").isNull(), F.lit(limited) & (F.length(no_nul) > MAX_CLEAN_CHARS)))
    )


def admitted_pages(captures: DataFrame, keep=("url",), keep_html: bool = False, limited: bool = True) -> DataFrame:
    """Decode and admit captures; returns only admitted rows with ``clean``. ``limited`` as in ``admit_pages``.

    Columns: capture_id, *keep, clean (and html when ``keep_html``).
    """
    extra = [k for k in keep if k not in ("url", "html_chars")]  # the latter comes from admission
    base = captures.select("capture_id", "url", "content", "metadata", *extra)
    dec = decode_bodies(base.withColumn("content_type", first_meta("Content-Type")),
                        keep=tuple(dict.fromkeys(("url", "content_type", *extra))))
    adm = admit_pages(dec, limited=limited).filter(F.col("reason").isNull())
    cols = ["capture_id", *dict.fromkeys(keep), "clean"]
    if keep_html:
        cols.append("html")
    return adm.select(*cols)


# --------------------------------------------------------------------------
# page_elements
# --------------------------------------------------------------------------

def page_elements(pages: DataFrame, html: str = "clean", keep_html: bool = False) -> DataFrame:
    """Parse each page once into the ``page`` struct (``PAGE_SCHEMA``).

    All other input columns pass through unchanged; the html column is
    dropped unless ``keep_html``.
    """
    in_fields = [f for f in pages.schema.fields if keep_html or f.name != html]
    out_schema = T.StructType(in_fields + [T.StructField("page", PAGE_SCHEMA, True)])
    pass_names = [f.name for f in in_fields]

    def parse_batches(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        from trawl.functions.htmlparse import parse_page

        page_type = to_arrow_type(PAGE_SCHEMA)
        for whole in batches:
            # a parsed page takes many times the memory of its text, so only a few are held at a time
            for start in range(0, whole.num_rows, PARSED_AT_ONCE):
                batch = whole.slice(start, PARSED_AT_ONCE)
                texts = batch.column(batch.schema.get_field_index(html)).to_pylist()
                parsed = pa.array([parse_page(t) for t in texts], type=page_type)
                arrays = [batch.column(batch.schema.get_field_index(n)) for n in pass_names]
                yield pa.RecordBatch.from_arrays(arrays + [parsed], names=pass_names + ["page"])

    return pages.mapInArrow(parse_batches, out_schema)


# --------------------------------------------------------------------------
# text from elements
# --------------------------------------------------------------------------

def _joined(nodes: Column) -> Column:
    # nullif computes the text once; a condition on it would compute it again for the result
    return F.nullif(collapse_ws(F.array_join(F.transform(nodes, lambda n: n["text"]), " ")), F.lit(""))


def body_text_col(page: str = "page") -> Column:
    """Text of BODY outside style, script and noscript, collapsed; null when empty."""
    return _joined(F.filter(F.col(f"{page}.nodes"), lambda n: n["body"]))


def scoped_text_col(page: str = "page") -> Column:
    """Text inside article, main, section or content-like divs, outside header,
    footer, nav and form; null when empty."""
    return _joined(F.filter(F.col(f"{page}.nodes"), lambda n: n["scoped"]))


def with_body_text(elements: DataFrame) -> DataFrame:
    t = body_text_col()
    return (elements.withColumn("text", t)
            .withColumn("words", F.when(F.col("text").isNotNull(), word_count("text")))
            .withColumn("chars", F.length("text")))


def first_nonblank(*arrays: Column) -> Column:
    """First value, trimmed, that is not blank across the given string arrays in order."""
    picks = [F.get(F.filter(F.transform(a, lambda v: strip_ws(v)), lambda v: v != ""), 0) for a in arrays]
    return F.coalesce(*picks)


def _meta_values(attr: str, value: str, field: str = "content", page: str = "page") -> Column:
    metas = F.filter(F.col(f"{page}.metas"), lambda m: m[attr] == value)
    return F.transform(metas, lambda m: m[field])


def _prop_values(itemprop: str, field: str, tag: str | None = None, page: str = "page") -> Column:
    def keep(p):
        cond = p["itemprop"] == itemprop
        if tag is not None:
            cond = cond & (p["tag"] == tag)
        return cond
    return F.transform(F.filter(F.col(f"{page}.props"), keep), lambda p: p[field])


def page_metadata_cols(page: str = "page") -> dict[str, Column]:
    """Seven declared fields from ordered selector lists; first non-blank wins."""
    def m(attr, value):
        return _meta_values(attr, value, page=page)
    links = F.col(f"{page}.links")
    times = F.transform(F.filter(F.col(f"{page}.props"), lambda p: p["tag"] == "time"), lambda p: p["datetime"])
    def meta_itemprop(value):
        return F.transform(F.filter(F.col(f"{page}.metas"), lambda x: x["itemprop"] == value), lambda x: x["content"])
    return {
        "canonical": first_nonblank(F.transform(F.filter(links, lambda l: l["rel"] == "canonical"),
                                                lambda l: l["href"])),
        "description": first_nonblank(m("property", "og:description"), m("name", "description"),
                                      m("name", "Description")),
        "title": first_nonblank(m("property", "og:title"), F.col(f"{page}.titles"), m("name", "title"),
                                F.col(f"{page}.h1s")),
        "keywords": first_nonblank(m("name", "keywords"), m("name", "Keywords")),
        "author": first_nonblank(m("name", "author"), m("name", "Author"),
                                 _prop_values("author", "content", page=page),
                                 _prop_values("author", "text", page=page)),
        "published": first_nonblank(m("property", "article:published_time"), meta_itemprop("datePublished"),
                                    _prop_values("datePublished", "content", page=page), m("name", "pubdate"),
                                    _prop_values("datePublished", "datetime", tag="time", page=page),
                                    times, m("name", "publishedDate")),
        "modified": first_nonblank(m("property", "og:updated_time"), meta_itemprop("dateModified"),
                                   _prop_values("dateModified", "content", page=page),
                                   m("http_equiv", "last-modified"), m("name", "last-modified")),
    }


def fetch_facts(charset: Column | None = None) -> Column:
    """What the fetcher reported about a page, as a map without blank values: title, content_type, statusCode, charset."""
    def first_of(*keys: str) -> Column:
        return F.coalesce(*(F.when(~is_blank(first_meta(k)), first_meta(k)) for k in keys))

    facts = {"title": first_of("parse.title", "title"), "content_type": first_of("Content-Type", "parse.Content-Type"), "statusCode": first_of("fetch.statusCode")}
    if charset is not None:
        facts["charset"] = charset
    entries = F.array(*(F.when(v.isNotNull(), F.struct(F.lit(k).alias("key"), v.alias("value"))) for k, v in facts.items()))
    return F.map_from_entries(F.array_compact(entries))


def declared_topics(prop: str, page: str = "page") -> Column:
    """Distinct contents of a page's meta tags of one property, such as ``article:tag``, in order; null if there are none."""
    texts = F.transform(F.filter(F.col(f"{page}.metas"), lambda m: F.lower(m["property"]) == prop), lambda m: strip_ws(m["content"]))
    found = F.array_distinct(F.filter(texts, lambda t: t != ""))
    return F.when(F.size(found) > 0, found)
