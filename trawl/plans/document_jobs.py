"""Document assembly: rendered-page preference, outcomes, the full search record,
metadata merge and the index layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.functions.text import collapse_ws, is_blank, strip_ws, word_count
from trawl.functions.urls import document_id, normalize_url
from trawl.operators import contacts as ct
from trawl.operators import content as C
from trawl.operators import jsonld as J
from trawl.operators import languages as lg
from trawl.plans import page_jobs as pj
from trawl.session import cut, job_dir, tune
from trawl.sources.snapshots import SnapshotStore
from trawl.sources.tables import read_table

MIN_CONTENT_CHARS = 50
DESCRIPTION_MAX_CHARS = 160


def _nonblank(c: Column) -> Column:
    return F.when(~is_blank(c), c)


# --------------------------------------------------------------------------
# rendered pages, outcomes
# --------------------------------------------------------------------------

def newest_render(rendered: DataFrame) -> DataFrame:
    """Newest render per url (largest timestamp_ms), as a partial max_by aggregate."""
    return rendered.groupBy("url").agg(F.max_by(
        F.struct(F.col("html_content").alias("r_html"), F.col("fetch_metadata.status").alias("r_status")),
        "timestamp_ms").alias("r"))


def prefer_rendered_of(decoded: DataFrame, rendered: DataFrame) -> DataFrame:
    """Rendered HTML when the newest render succeeded (200/204 with content), else the fetched HTML.

    Input: decoded captures (capture_id, url, html). Output: capture_id, url, method, html.
    """
    j = decoded.join(newest_render(rendered), "url", "left")
    ok = F.col("r.r_status").isin(200, 204) & F.col("r.r_html").isNotNull()
    return j.select("capture_id", "url", F.when(ok, F.lit("rendered")).otherwise(F.lit("direct")).alias("method"),
                    F.when(ok, F.col("r.r_html")).otherwise(F.col("html")).alias("html"))


def prefer_rendered(spark: SparkSession, base: str) -> DataFrame:
    tune(spark)
    dec = C.decode_bodies(read_table(spark, base, "captures"))
    return prefer_rendered_of(dec, read_table(spark, base, "rendered")).select("capture_id", "method", "html")


def outcomes_of(captures: DataFrame) -> DataFrame:
    """Every capture with an outcome and indexable text: capture_id, url, method, reason, text, title.

    ``title`` is the one the page declares, if it was admitted.
    """
    dec = C.decode_bodies(captures.withColumn("content_type", C.first_meta("Content-Type")),
                          keep=("url", "content_type", "http_status", "text"))
    adm = C.admit_pages(dec.withColumnRenamed("text", "parser_text"))
    parsed = C.page_elements(adm.select("capture_id", "url", "http_status", "parser_text", "html", "reason", "clean"),
                             html="clean")
    body = C.body_text_col()
    code = F.col("http_status")
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(code.isNull(), F.lit("http_none"))
        .when(code != 200, F.concat(F.lit("http_"), code.cast("string")))
        .when(F.length(strip_ws(F.coalesce(body, F.lit("")))) < MIN_CONTENT_CHARS, F.lit("too_short_or_empty"))
    )
    x = parsed.select("capture_id", "url", "parser_text", "html", body.alias("body"), reason.alias("reason"),
                      C.page_metadata_cols()["title"].alias("title"))
    ok = F.col("reason").isNull()
    text = F.when(ok, F.col("body")).otherwise(F.coalesce("parser_text", "html", F.lit("")))
    return x.select("capture_id", "url", F.when(ok, F.lit("direct")).otherwise(F.lit("fallback")).alias("method"),
                    "reason", text.alias("text"), "title")


def page_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Every capture with an outcome and indexable text; no page with a url is dropped."""
    tune(spark)
    found = outcomes_of(read_table(spark, base, "captures"))
    return found.select("capture_id", "url", "method", "reason", "text", F.length("text").cast("int").alias("length"))


# --------------------------------------------------------------------------
# the full document
# --------------------------------------------------------------------------

def _address_rows(pages: DataFrame) -> DataFrame:
    """JSON-LD, tagged and guessed addresses in that order, first per normalised raw line."""
    items = pj.jsonld_item_rows(pages)
    s = ct.structured_addresses(items).select(
        "capture_id", F.lit(0).alias("tier"), "position", "street", "locality", "region", "postal_code", "country", "raw")
    t = ct.tagged_addresses(pages).select(
        "capture_id", F.lit(1).alias("tier"), "position", "street", "locality", F.lit(None).cast("string").alias("region"),
        "postal_code", F.lit(None).cast("string").alias("country"), "raw")
    g = ct.guessed_addresses(pages).select(
        "capture_id", F.lit(2).alias("tier"), "position", "street", "locality", F.lit(None).cast("string").alias("region"),
        "postal_code", F.lit(None).cast("string").alias("country"), "raw")
    allr = s.unionByName(t).unionByName(g).withColumn("key", F.lower(collapse_ws("raw")))
    first = allr.groupBy("capture_id", "key").agg(F.min_by(F.struct(
        "tier", "position", "street", "locality", "region", "postal_code", "country", "raw"),
        F.struct("tier", "position")).alias("a"))
    return first.groupBy("capture_id").agg(F.array_sort(F.collect_list(F.col("a"))).alias("a")).select(
        "capture_id", F.transform("a", lambda x: F.struct(
            x["street"].alias("streetAddress"), x["locality"].alias("addressLocality"),
            x["region"].alias("addressRegion"), x["postal_code"].alias("postalCode"),
            x["country"].alias("addressCountry"), x["raw"].alias("raw"))).alias("addresses"))


def extract_documents_of(spark: SparkSession, base: str, pages: DataFrame, stats: dict | None = None) -> DataFrame:
    """Build the search document of each page with enough main text.

    ``pages``: parsed pages with capture_id, url, metadata, fetched_at, html,
    page (written once, since several branches read it). ``stats``: corpus
    statistics fitted elsewhere (see ``page_jobs.corpus_statistics``); by
    default the pages are their own corpus.
    """
    stats = stats or {}
    meta = C.page_metadata_cols()
    items = pj.items_of(pages)
    langs, n_langs = lg.declared_languages_cols(items)
    cid = C.first_meta("company_id")
    company = F.when(~is_blank(cid), cid)
    norm = normalize_url(F.col("url"))
    country, _ = ct.country_hint_cols(items, pj.host_col())
    parser_title = F.get(F.filter(F.transform(F.coalesce(F.col("metadata")["parse.title"],
                                                         F.array().cast("array<string>")), strip_ws),
                                  lambda t: t != ""), 0)
    base_cols = pages.select(
        "capture_id", "url", "fetched_at",
        document_id(company, norm).alias("document_id"),
        F.coalesce(company, F.col("url")).alias("company_id"),
        F.coalesce(meta["title"], parser_title).alias("title"),
        meta["author"].alias("author"), meta["published"].alias("date"), meta["modified"].alias("modified"),
        meta["canonical"].alias("canonical"),
        F.get(F.transform(F.filter("page.metas", lambda m: m["property"] == "og:site_name"), lambda m: m["content"]),
              0).alias("sitename"),
        langs.alias("declared_languages"), n_langs.alias("declared_count"),
        ct.emails_col(F.col("html")).alias("emails"),
        ct.social_col(F.col("html")).alias("social_media"),
        F.length("html").cast("int").alias("received_html_chars"),
        F.map_from_entries(F.transform(F.map_entries(F.coalesce("metadata", F.create_map().cast(
            "map<string,array<string>>"))), lambda e: F.struct(e["key"], F.get(e["value"], 0)))).alias("metadata"),
        country.alias("region"), lg.language_sources(items).alias("language_sources"), C.fetch_facts().alias("fetch_metadata"),
        C.declared_topics("article:section").alias("categories"), C.declared_topics("article:tag").alias("tags"),
    )
    main = cut(pj.main_content_of(pages), "main_text")
    content = main.select("capture_id", F.col("text").alias("content"))
    desc = pj.descriptions_of(spark, pages, main, stats.get("summaries"))
    kws = pj.keywords_of(pages, stats.get("keywords"))
    detected = pj.detected_languages_of(spark, base, pages).select(
        "capture_id", F.col("languages").alias("detected_languages"))
    phones = pj.phones_of(spark, base, pages)
    ph = phones.groupBy("capture_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("kind") == "phone", F.col("number")))).alias("phones"),
        F.array_sort(F.collect_set(F.when(F.col("kind") == "fax", F.col("number")))).alias("faxes"))
    addrs = _address_rows(pages)
    d = (content.join(base_cols, "capture_id").join(desc, "capture_id", "left").join(kws, "capture_id", "left")
         .join(detected, "capture_id", "left").join(ph, "capture_id", "left").join(addrs, "capture_id", "left"))

    def nn(c):
        return F.when(F.size(c) > 0, c)
    languages = F.coalesce("declared_languages", "detected_languages")
    contact = F.struct(nn(F.col("emails")).alias("emails"), nn(F.col("phones")).alias("phones"),
                       nn(F.col("faxes")).alias("faxes"), F.col("social_media").alias("social_media"),
                       nn(F.col("addresses")).alias("addresses"))
    has_contact = (F.coalesce(F.size("emails"), F.lit(0)) + F.coalesce(F.size("phones"), F.lit(0))
                   + F.coalesce(F.size("faxes"), F.lit(0)) + F.coalesce(F.size(F.map_keys("social_media")), F.lit(0))
                   + F.coalesce(F.size("addresses"), F.lit(0))) > 0
    extraction = F.struct(
        F.lit("main_content").alias("method"), F.col("author"), F.col("date"), F.col("sitename"),
        F.col("categories"), F.col("tags"), F.to_json("fetch_metadata").alias("fetch_metadata"),
        F.lit(None).cast("double").alias("extraction_time"),
        word_count("content").alias("word_count"), F.length("content").cast("int").alias("character_count"),
        F.col("received_html_chars"), has_contact.alias("contact_us_extracted"),
        F.struct(F.col("source"), F.col("length"), F.lit(DESCRIPTION_MAX_CHARS).alias("max_chars"),
                 F.lit("declared_or_generated").alias("mode")).alias("seo_description"),
        F.struct(F.when(F.col("declared_languages").isNotNull(), F.lit("extracted"))
                 .when(F.col("detected_languages").isNotNull(), F.lit("detected")).alias("method"),
                 F.when(F.size("language_sources") > 0, F.to_json("language_sources")).alias("source_details"),
                 F.coalesce(F.when(F.col("declared_languages").isNotNull(), F.col("declared_count")),
                            F.size("detected_languages")).cast("int").alias("count")).alias("languages"),
        F.struct(F.col("method"), F.col("method").alias("source"), F.col("count")).alias("keywords"),
    )
    return d.select(
        "document_id", "url", "company_id", _nonblank(F.col("title")).alias("title"), "content",
        F.col("description").alias("seo_description"), F.col("keywords"), languages.alias("languages"),
        F.when(has_contact, contact).alias("contact_us"), "metadata", extraction.alias("extraction_metadata"),
        (F.unix_micros("fetched_at") / 1000).cast("long").alias("timestamp"),
        "capture_id", "canonical", "modified",
    )


def extract_documents(spark: SparkSession, base: str) -> DataFrame:
    parsed = pj.parsed_pages(spark, base, keep=("url", "metadata", "fetched_at"), keep_html=True, limited=False)
    pages = pj.materialize(spark, parsed.withColumn("ld_items", J.page_items()))
    return extract_documents_of(spark, base, pages)


def provenance_of(pages: DataFrame, detected: DataFrame) -> DataFrame:
    """Where each page's languages came from, what the fetcher reported, and the categories and tags that the page declares.

    ``pages``: parsed pages with capture_id, metadata, charset and page. ``detected``: the languages found in texts, by capture_id.
    """
    declared, _ = lg.declared_languages_cols(pj.items_of(pages))
    about = pages.select(
        "capture_id", declared.isNotNull().alias("declared"), lg.language_sources(pj.items_of(pages)).alias("language_sources"),
        C.fetch_facts(F.col("charset")).alias("fetch_metadata"),
        C.declared_topics("article:section").alias("categories"), C.declared_topics("article:tag").alias("tags"))
    found = detected.where(F.size("languages") > 0).select("capture_id", F.lit(True).alias("found"))
    method = F.when(F.col("declared"), "extracted").when(F.col("found"), "detected").otherwise("none")
    return about.join(found, "capture_id", "left").select(
        "capture_id", method.alias("language_method"), "language_sources", "fetch_metadata", "categories", "tags")


def document_provenance(spark: SparkSession, base: str) -> DataFrame:
    """Where each page's languages came from, what the fetcher reported, and its declared categories and tags."""
    tune(spark)
    captures = read_table(spark, base, "captures").withColumn("content_type", C.first_meta("Content-Type"))
    admitted = C.admit_pages(C.decode_bodies(captures, keep=("url", "metadata", "content_type"))).where("reason IS NULL")
    pages = C.page_elements(admitted.select("capture_id", "url", "metadata", "charset", "clean"))
    pages = pj.materialize(spark, pages.withColumn("ld_items", J.page_items()))
    return provenance_of(pages, pj.detected_languages_of(spark, base, pages))


def merge_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Page metadata, completed with extracted fields.

    A key that has a value keeps its whole list. One that is missing or has only blanks gets what was extracted, if anything was.
    """
    pages = pj.materialize(spark, pj.parsed_pages(spark, base, keep=("url", "metadata")))
    meta = C.page_metadata_cols()
    langs, _ = lg.declared_languages_cols(J.page_items())
    cid = C.first_meta("company_id")
    company = F.when(~is_blank(cid), cid)
    norm = normalize_url(F.col("url"))
    body = C.body_text_col()
    ext = pages.select(
        "capture_id", "url", "metadata",
        F.when(F.length(F.coalesce(body, F.lit(""))) >= MIN_CONTENT_CHARS, meta["title"]).alias("x_title"),
        F.coalesce(company, F.col("url")).alias("x_company_id"),
        document_id(company, norm).alias("x_document_id"), langs.alias("x_languages"))
    desc = pj.descriptions_of(spark, pages).select("capture_id", F.col("description").alias("x_description"))
    kws = pj.keywords_of(pages).select("capture_id", F.col("keywords").alias("x_keywords"))
    j = ext.join(desc, "capture_id", "left").join(kws, "capture_id", "left")
    # captures that were not admitted keep their metadata, with id and company added
    cap = read_table(spark, base, "captures")
    rest = cap.join(pages.select("capture_id"), "capture_id", "left_anti").select(
        "capture_id", "url", "metadata",
        F.lit(None).cast("string").alias("x_title"),
        F.coalesce(company, F.col("url")).alias("x_company_id"),
        document_id(company, norm).alias("x_document_id"),
        F.lit(None).cast("array<string>").alias("x_languages"),
        F.lit(None).cast("string").alias("x_description"),
        F.lit(None).cast("array<string>").alias("x_keywords"))
    allr = j.unionByName(rest)
    m = F.coalesce(F.col("metadata"), F.create_map().cast("map<string,array<string>>"))
    extracted = {
        "parse.title": F.array("x_title"), "company_id": F.array("x_company_id"), "seo_description": F.array("x_description"),
        "parse.keywords": F.col("x_keywords"), "languages": F.col("x_languages"), "document_id": F.array("x_document_id")}

    def entry(key: str, found: Column) -> Column:
        found = F.filter(found, lambda v: ~is_blank(v))
        replaces = (F.size(found) > 0) & ~F.coalesce(F.exists(m[key], lambda v: ~is_blank(v)), F.lit(False))
        return F.when(replaces, F.struct(F.lit(key).alias("key"), found.alias("value")))

    added = F.filter(F.array(*[entry(key, found) for key, found in extracted.items()]), lambda e: e.isNotNull())
    allr = allr.select("capture_id", m.alias("m"), F.map_from_entries(added).alias("added"))
    kept = F.map_filter("m", lambda k, v: ~F.map_contains_key("added", k))
    return allr.select("capture_id", F.map_concat(kept, "added").alias("metadata"))


# --------------------------------------------------------------------------
# index layout and sink
# --------------------------------------------------------------------------

def index_layout(docs: DataFrame) -> DataFrame:
    """Index fields; nested values as JSON text; one current document per url (newest timestamp)."""
    x = docs.select(
        "url", F.col("content").alias("text"), "title", F.col("seo_description").alias("description"),
        "keywords", F.col("extraction_metadata.author").alias("author"),
        F.col("extraction_metadata.date").alias("publishedDate"), F.col("modified").alias("lastModified"),
        "canonical", "company_id", "languages", "document_id",
        F.to_json("extraction_metadata").alias("extraction_metadata"),
        F.to_json("contact_us").alias("contact_us"), "timestamp", "capture_id")
    cols = [c for c in x.columns if c != "url"]
    newest = x.groupBy("url").agg(F.max_by(F.struct(*cols), F.struct("timestamp", "capture_id")).alias("d"))
    return newest.select("url", *[F.col(f"d.{c}").alias(c) for c in cols if c != "capture_id"])


def bulk_lines(index_docs: DataFrame, index: str = "content") -> DataFrame:
    """Bulk-indexing text lines: an index action line, then the document line, per document.

    The document id is the action's ``_id``, so re-sending a batch overwrites
    rather than duplicates. Lines of one document stay adjacent because each
    row becomes its two lines in place.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("document_id").alias("_id")).alias("index")))
    source = F.to_json(F.struct(*[F.col(c) for c in index_docs.columns]))
    return index_docs.select(F.explode(F.array(action, source)).alias("value"))


def write_index(docs: DataFrame, location: str, fmt: str = "parquet", index: str = "content") -> None:
    """Write index-layout documents as Parquet or as bulk JSON lines (``fmt='bulk'``).

    The location must not exist yet; publish versions with a snapshot store instead
    of rewriting one path.
    """
    if fmt == "bulk":
        bulk_lines(docs, index).write.mode("errorifexists").text(location)
    else:
        docs.write.mode("errorifexists").parquet(location)


def index_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents in index layout, written as one current row per url; returns the written table."""
    docs = extract_documents(spark, base)
    store = SnapshotStore(spark, f"{job_dir(spark, 'index_documents')}/documents")
    store.publish(index_layout(docs))
    return store.read()
