"""Page jobs: content, metadata, keywords, languages and contacts of captured pages.

Every job starts from ``captures`` and runs ``decode -> admit -> parse`` once.
Jobs that need several derived parts of the same pages (descriptions,
documents) checkpoint the parsed pages first, so the Python parse runs once
per page per job and later branches read the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trawl.functions.text import STOPWORDS, clamp, collapse_ws, is_blank, strip_ws, unescape_entities, word_count
from trawl.functions.urls import authority_host, document_id, normalize_url, url_part
from trawl.operators import contacts as ct
from trawl.operators import content as C
from trawl.operators import jsonld as J
from trawl.operators import keywords as kw
from trawl.operators import languages as lg
from trawl.plans.frontier_jobs import publish_side
from trawl.session import cut, tune
from trawl.sources.tables import read_table


def _captures(spark: SparkSession, base: str) -> DataFrame:
    tune(spark)
    return read_table(spark, base, "captures")


def parsed_pages(spark: SparkSession, base: str, keep=("url",), keep_html: bool = False, limited: bool = True) -> DataFrame:
    """Admitted captures parsed once: capture_id, *keep, [html], page. ``limited`` as in ``admit_pages``."""
    return C.page_elements(C.admitted_pages(_captures(spark, base), keep=keep, keep_html=keep_html, limited=limited))


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table under the session's checkpoint folder and read it back."""
    return cut(df, "pages")


def items_of(pages: DataFrame) -> Column:
    """JSON-LD item texts of each page: the precomputed ``ld_items`` column when present."""
    return F.col("ld_items") if "ld_items" in pages.columns else J.page_items()


def host_col(url: str = "url") -> Column:
    """Host of the normalised url (lower-case, no port)."""
    n = normalize_url(F.col(url))
    return F.when(n.isNotNull(), authority_host(url_part(n, "authority")))


# --------------------------------------------------------------------------
# decoding, admission, parsing, text
# --------------------------------------------------------------------------

def decode_bodies(spark: SparkSession, base: str) -> DataFrame:
    return C.decode_bodies(_captures(spark, base)).select("capture_id", "url", "charset", "html")


def charset_profile(spark: SparkSession, base: str) -> DataFrame:
    cap = _captures(spark, base).withColumn("content_type", F.lower(strip_ws(C.first_meta("Content-Type"))))
    dec = C.decode_bodies(cap, keep=("content_type",))
    return dec.groupBy("charset", "content_type").agg(
        F.count(F.lit(1)).alias("captures"), F.count_if(F.col("invalid")).alias("invalid"))


def admit_pages(spark: SparkSession, base: str) -> DataFrame:
    cap = _captures(spark, base).withColumn("content_type", C.first_meta("Content-Type"))
    dec = C.decode_bodies(cap, keep=("content_type",))
    return C.admit_pages(dec).select("capture_id", "reason", "clean", "html_chars", "truncated")


def page_elements(spark: SparkSession, base: str) -> DataFrame:
    return parsed_pages(spark, base, limited=False)


def body_text(spark: SparkSession, base: str) -> DataFrame:
    return C.with_body_text(parsed_pages(spark, base, keep=())).select("capture_id", "text", "words", "chars")


def scoped_text(spark: SparkSession, base: str) -> DataFrame:
    return parsed_pages(spark, base, keep=()).select("capture_id", C.scoped_text_col().alias("text"))


def page_metadata(spark: SparkSession, base: str) -> DataFrame:
    cols = C.page_metadata_cols()
    return parsed_pages(spark, base, keep=()).select("capture_id", *[v.alias(k) for k, v in cols.items()])


def jsonld_items(spark: SparkSession, base: str) -> DataFrame:
    return jsonld_item_rows(parsed_pages(spark, base, keep=()))


def jsonld_item_rows(pages: DataFrame) -> DataFrame:
    return pages.select("capture_id", F.posexplode(items_of(pages)).alias("position", "item_json")).select(
        "capture_id", F.col("position").cast("int").alias("position"),
        J.item_type(F.col("item_json")).alias("item_type"), "item_json")


# --------------------------------------------------------------------------
# main content and summaries
# --------------------------------------------------------------------------

def main_content_of(pages: DataFrame, min_chars: int = 50, repeat_pages: int = 3) -> DataFrame:
    """Main text per page: content regions when they hold text, else body blocks
    without boilerplate, tables, link-dense blocks and blocks repeated on at
    least ``repeat_pages`` pages of the same host. Pages under ``min_chars``
    give no row. Input: capture_id, url, page. Output: capture_id, url, host, text.
    """
    def block(s):
        return F.struct(collapse_ws(s["text"]).alias("text"), s["scoped"].alias("scoped"))
    usable = F.filter("segments", lambda s: s["body"] & ~s["boiler"] & ~s["tabular"]
                      & (s["link_chars"] * 2 <= s["chars"]))
    # The host is found before the page is split, and texts are collapsed while it is, so each is computed once.
    segs = pages.select("capture_id", "url", host_col().alias("host"), "page.segments").select(
        "capture_id", "url", "host", F.posexplode(F.transform(usable, block)).alias("pos", "s")).select(
        "capture_id", "url", "host", "pos", "s.text", "s.scoped")
    segs = segs.filter(F.col("text") != "").withColumn("h", F.sha1("text"))
    # two branches read the segments; writing them once keeps the parse from running twice
    segs = cut(segs, "segments")
    repeated = (segs.select("host", "h", "capture_id").distinct().groupBy("host", "h")
                .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= repeat_pages).select("host", "h"))
    tagged = segs.join(repeated.withColumn("rep", F.lit(True)), ["host", "h"], "left")
    per_page = tagged.groupBy("capture_id", "url", "host").agg(
        F.array_sort(F.collect_list(F.struct("pos", "text", "scoped", F.col("rep").isNotNull().alias("rep"))))
        .alias("b"))

    def joined(pred):
        return F.array_join(F.transform(F.filter("b", pred), lambda x: x["text"]), "\n")
    scoped = joined(lambda x: x["scoped"])
    unrepeated = joined(lambda x: ~x["rep"])
    allb = joined(lambda x: F.lit(True))
    text = (F.when(F.length(scoped) >= min_chars, scoped)
            .when(F.length(unrepeated) >= min_chars, unrepeated).otherwise(allb))
    return per_page.select("capture_id", "url", "host", text.alias("text")).filter(F.length("text") >= min_chars)


def main_content(spark: SparkSession, base: str) -> DataFrame:
    mc = main_content_of(parsed_pages(spark, base, limited=False))
    return mc.select("capture_id", "url", "host", "text", F.length("text").alias("chars"),
                     word_count("text").alias("words"))


SENTENCE_SPLIT = r"(?<=[.!?])\s+"


def summary_statistics(texts: DataFrame) -> tuple[DataFrame, int]:
    """Fitted corpus statistics for summaries: (term, df) over whole texts and their count."""
    docs = cut(texts.filter(F.col("text").isNotNull()).select("capture_id", "text"), "summary_docs")
    df = kw.keyword_terms(docs, 1 << 30).distinct().groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return cut(df, "summary_df"), docs.count()


def summarize(texts: DataFrame, sentences: int = 3, limit: int = 160,
              stats: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Generated description: the ``sentences`` highest-scoring sentences in page order, clamped.

    A sentence scores the mean corpus TF-IDF weight of its terms on the page;
    ``stats`` gives fitted (df table, N) instead of the texts' own.
    Input: capture_id, text. Output: capture_id, summary.
    """
    docs = cut(texts.filter(F.col("text").isNotNull()).select("capture_id", "text"), "summary_docs")
    sent = docs.select("capture_id", F.posexplode(F.split(F.regexp_replace("text", r"\n", " "), SENTENCE_SPLIT))
                       .alias("pos", "sentence")).filter(~is_blank("sentence"))
    terms = sent.select("capture_id", "pos", F.explode(F.regexp_extract_all(
        F.lower("sentence"), F.lit(kw.TERM_RE), 0)).alias("term"))
    terms = terms.filter((F.length("term") >= 3) & ~F.col("term").isin(*STOPWORDS))
    tf = terms.groupBy("capture_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    if stats is None:
        df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
        n_docs = max(docs.count(), 1)
    else:
        df, n_docs = stats
    weights = tf.join(df, "term").select("capture_id", "term",
                                         (F.col("tf") * F.log(F.lit(float(max(n_docs, 1))) / F.col("df"))).alias("w"))
    scores = terms.join(weights, ["capture_id", "term"]).groupBy("capture_id", "pos").agg(F.avg("w").alias("score"))
    ranked = sent.join(scores, ["capture_id", "pos"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    w = Window.partitionBy("capture_id").orderBy(F.col("score").desc(), F.col("pos").asc())
    top = ranked.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= sentences)
    picked = top.groupBy("capture_id").agg(F.array_sort(F.collect_list(F.struct("pos", "sentence"))).alias("s"))
    return picked.select("capture_id", clamp(F.array_join(F.transform("s", lambda x: x["sentence"]), " "), limit)
                         .alias("summary"))


def summarize_pages(spark: SparkSession, base: str) -> DataFrame:
    mc = main_content_of(parsed_pages(spark, base, limited=False))
    return summarize(mc.select("capture_id", "text"))


def _declared_description(pages: DataFrame) -> DataFrame:
    metas = F.col("page.metas")

    def first_tag(attr, value):
        tag = F.get(F.filter(metas, lambda m: m[attr] == value), 0)
        v = F.coalesce(F.when(tag["content"] != "", tag["content"]), tag["value"])
        return F.when(collapse_ws(v) != "", collapse_ws(v))
    tiers = [
        (first_tag("name", "description"), "meta:description"),
        (first_tag("property", "og:description"), "og:description"),
        (first_tag("name", "twitter:description"), "twitter:description"),
        (first_tag("itemprop", "description"), "itemprop:description"),
    ]

    def ld_desc(it):
        texts = [F.when(J._kind(v) == "STRING", F.try_variant_get(v, "$", "string")) for v in (J.field(it, "description"), J.field(it, "desc"))]
        return F.coalesce(*[F.when(~is_blank(s), collapse_ws(unescape_entities(s))) for s in texts])
    ld = F.get(F.filter(F.transform(items_of(pages), ld_desc), lambda x: x.isNotNull()), 0)
    tiers.append((ld, "jsonld"))
    desc = F.coalesce(*[c for c, _ in tiers])
    src = F.coalesce(*[F.when(c.isNotNull(), F.lit(s)) for c, s in tiers])
    return pages.select("capture_id", desc.alias("declared"), src.alias("declared_source"))


def descriptions_of(spark: SparkSession, pages: DataFrame, main: DataFrame | None = None,
                    stats: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Description with its source; the summary is computed only for pages that need it.

    Sentences are weighed against the main texts of all ``pages``, so a summary is the one that ``summarize`` gives the
    whole corpus. ``main`` is that text when the caller already has it; ``stats`` are fitted summary statistics.
    """
    declared = _declared_description(pages)
    need = declared.filter(F.col("declared").isNull()).select("capture_id")
    if main is None:
        main = cut(main_content_of(pages), "main_text")
    stats = stats or summary_statistics(main)
    gen = summarize(main.join(need, "capture_id", "left_semi").select("capture_id", "text"), stats=stats)
    j = declared.join(gen, "capture_id", "left")
    d = F.coalesce("declared", F.when(~is_blank("summary"), F.col("summary")))
    src = F.when(F.col("declared").isNotNull(), F.col("declared_source")).when(d.isNotNull(), F.lit("generated"))
    return j.select("capture_id", d.alias("description"), src.alias("source"), F.length(d).cast("int").alias("length"))


def page_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """The description of each page within the size limit; longer pages only count as text to weigh sentences against."""
    pages = materialize(spark, parsed_pages(spark, base, keep=("url", "html_chars"), limited=False))
    within = pages.where(F.col("html_chars") <= C.MAX_HTML_CHARS).select("capture_id")
    return descriptions_of(spark, pages).join(within, "capture_id", "left_semi")


# --------------------------------------------------------------------------
# keywords
# --------------------------------------------------------------------------

def meta_keywords(spark: SparkSession, base: str) -> DataFrame:
    return parsed_pages(spark, base, keep=()).select("capture_id", kw.meta_keywords_col().alias("keywords"))


def jsonld_keywords(spark: SparkSession, base: str) -> DataFrame:
    return parsed_pages(spark, base, keep=()).select(
        "capture_id", kw.jsonld_keywords_col(J.page_items()).alias("keywords"))


def corpus_statistics(pages: DataFrame) -> dict:
    """Statistics fitted once on a corpus of parsed pages, for jobs that score other pages later."""
    return {"keywords": kw.term_statistics(corpus_docs(pages)),
            "summaries": summary_statistics(main_content_of(pages).select("capture_id", "text"))}


def corpus_docs(pages: DataFrame) -> DataFrame:
    return pages.select("capture_id", C.body_text_col().alias("text"))


def corpus_keywords(spark: SparkSession, base: str) -> DataFrame:
    return kw.corpus_keywords(corpus_docs(parsed_pages(spark, base, keep=())))


def clean_generated_keywords(spark: SparkSession, base: str) -> DataFrame:
    kwd = C.page_metadata_cols()["keywords"]
    pages = parsed_pages(spark, base, keep=()).select("capture_id", kwd.alias("raw")).filter(F.col("raw").isNotNull())
    return pages.select("capture_id", kw.clean_generated_keywords_col(F.col("raw")).alias("keywords"))


def keywords_of(pages: DataFrame, stats: tuple[DataFrame, int] | None = None) -> DataFrame:
    """Keywords of each page from its first source that has any; corpus terms are ranked only for pages that declare none."""
    declared = cut(pages.select("capture_id", kw.meta_keywords_col().alias("meta"),
                                kw.jsonld_keywords_col(items_of(pages)).alias("ld")), "declared_keywords")
    complete = declared.groupBy("capture_id").agg(
        (F.every(F.col("meta").isNotNull()) | F.every(F.col("ld").isNotNull())).alias("complete"))
    corpus = kw.corpus_keywords(corpus_docs(pages), stats=stats, without=complete.where("complete").select("capture_id"))
    return kw.page_keywords(declared.select("capture_id", F.col("meta").alias("keywords")),
                            declared.select("capture_id", F.col("ld").alias("keywords")), corpus)


def page_keywords(spark: SparkSession, base: str) -> DataFrame:
    return keywords_of(materialize(spark, parsed_pages(spark, base, keep=())))


# --------------------------------------------------------------------------
# languages
# --------------------------------------------------------------------------

def declared_languages(spark: SparkSession, base: str) -> DataFrame:
    langs, n = lg.declared_languages_cols(J.page_items())
    return parsed_pages(spark, base, keep=()).select("capture_id", langs.alias("languages"), n.alias("count"))


def language_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Profiles learned from all labelled samples."""
    return lg.train_language_profiles(read_table(spark, base, "lang_samples"))


def train_language_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Language profiles from all samples; how well such profiles do on samples left out of them is written beside."""
    tune(spark)
    publish_side(spark, lg.detection_accuracy(read_table(spark, base, "lang_samples")), "train_language_profiles", "accuracy")
    return language_profiles(spark, base)


def detection_text(pages: DataFrame) -> Column:
    """Text scored by the detector: body segments one per line."""
    return F.array_join(F.transform(F.filter("page.segments", lambda s: s["body"]),
                                    lambda s: collapse_ws(s["text"])), "\n")


def detected_languages_of(spark: SparkSession, base: str, pages: DataFrame) -> DataFrame:
    langs, _ = lg.declared_languages_cols(items_of(pages))
    undeclared = pages.filter(langs.isNull()).select(F.col("capture_id").alias("doc_id"),
                                                     detection_text(pages).alias("text"))
    profiles = materialize(spark, language_profiles(spark, base))
    return lg.detect_languages(undeclared, profiles).withColumnRenamed("doc_id", "capture_id")


def detect_languages(spark: SparkSession, base: str) -> DataFrame:
    pages = materialize(spark, parsed_pages(spark, base, keep=()))
    return detected_languages_of(spark, base, pages).select("capture_id", "languages", "top_probability")


def language_mix_by_host(spark: SparkSession, base: str) -> DataFrame:
    pages = materialize(spark, parsed_pages(spark, base))
    langs, _ = lg.declared_languages_cols(J.page_items())
    declared = pages.select("capture_id", "url", host_col().alias("host"), F.get(langs, 0).alias("declared"))
    detected = detected_languages_of(spark, base, pages).select(
        "capture_id", F.get("languages", 0).alias("detected"))
    j = declared.join(detected, "capture_id", "left")
    return j.groupBy("host", F.coalesce("declared", "detected").alias("language")).agg(
        F.count_distinct("url").alias("pages"))


# --------------------------------------------------------------------------
# contacts
# --------------------------------------------------------------------------

def emails(spark: SparkSession, base: str) -> DataFrame:
    return parsed_pages(spark, base, keep=(), keep_html=True).select(
        "capture_id", ct.emails_col(F.col("html")).alias("emails"))


def social_profiles(spark: SparkSession, base: str) -> DataFrame:
    return parsed_pages(spark, base, keep=(), keep_html=True).select(
        "capture_id", ct.social_col(F.col("html")).alias("social"))


def _country(pages: DataFrame | None = None) -> tuple[Column, Column]:
    items = J.page_items() if pages is None else items_of(pages)
    return ct.country_hint_cols(items, host_col())


def country_hints(spark: SparkSession, base: str) -> DataFrame:
    country, source = _country()
    return parsed_pages(spark, base).select("capture_id", country.alias("country"), source.alias("source"))


def phone_candidates(spark: SparkSession, base: str) -> DataFrame:
    pages = parsed_pages(spark, base, keep=(), keep_html=True)
    return pages.select("capture_id", ct.phone_candidates_col(
        F.col("html"), C.body_text_col(), J.page_items()).alias("candidates"))


def fax_candidates(spark: SparkSession, base: str) -> DataFrame:
    return parsed_pages(spark, base, keep=(), keep_html=True).select(
        "capture_id", ct.fax_candidates_col(F.col("html")).alias("faxes"))


def _dial_plan(spark: SparkSession, base: str) -> list:
    rows = read_table(spark, base, "dial_plan").limit(10_001).collect()
    if len(rows) > 10_000:
        raise ValueError("dial plan is meant to be a small fixed table")
    return rows


def phones_of(spark: SparkSession, base: str, pages: DataFrame) -> DataFrame:
    """Normalised phone and fax numbers: capture_id, kind, number, normalized."""
    plan = _dial_plan(spark, base)
    country, _ = _country(pages)
    x = pages.select(
        "capture_id", country.alias("region"),
        ct.phone_candidates_col(F.col("html"), C.body_text_col(), items_of(pages)).alias("phone"),
        ct.fax_candidates_col(F.col("html")).alias("fax"))
    ex = x.select("capture_id", "region", F.explode(F.array(
        F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("c")),
        F.struct(F.lit("fax").alias("kind"), F.col("fax").alias("c")))).alias("k")).select(
        "capture_id", "region", F.col("k.kind").alias("kind"), F.col("k.c").alias("candidates"))
    ex = ex.select("capture_id", "kind", F.explode(F.transform(
        "candidates", lambda c: ct.phone_number(c, F.col("region"), plan))).alias("n"))
    return ex.select("capture_id", "kind", "n.number", "n.normalized").filter(
        F.col("number") != "").dropDuplicates(["capture_id", "kind", "number"])


def normalize_phones(spark: SparkSession, base: str) -> DataFrame:
    return phones_of(spark, base, parsed_pages(spark, base, keep_html=True))


def structured_addresses(spark: SparkSession, base: str) -> DataFrame:
    return ct.structured_addresses(jsonld_item_rows(parsed_pages(spark, base, keep=())))


def tagged_addresses(spark: SparkSession, base: str) -> DataFrame:
    return ct.tagged_addresses(parsed_pages(spark, base, keep=()))


def guessed_addresses(spark: SparkSession, base: str) -> DataFrame:
    return ct.guessed_addresses(parsed_pages(spark, base, keep=()))


def company_col() -> Column:
    """The company a page belongs to: its ``company_id``, else its host."""
    company_id = C.first_meta("company_id")
    return F.coalesce(F.when(~is_blank(company_id), company_id), host_col())


def contact_details(spark: SparkSession, base: str, pages: DataFrame) -> DataFrame:
    """Every contact detail of each page: capture_id, kind, value.

    Kinds are email, phone, fax, social and address. Emails and addresses are in lower case, phone and fax numbers
    are those with a known form. ``pages`` is read several times and should be written before.
    """
    def listed(kind: str, values: Column) -> DataFrame:
        return pages.select("capture_id", F.lit(kind).alias("kind"), F.explode(values).alias("value"))

    numbers = phones_of(spark, base, pages).where("normalized").select("capture_id", "kind", F.col("number").alias("value"))
    found = listed("email", F.transform(ct.emails_col(F.col("html")), F.lower)).union(numbers)
    found = found.union(listed("social", F.flatten(F.map_values(ct.social_col(F.col("html"))))))
    for addresses in (ct.structured_addresses(jsonld_item_rows(pages)), ct.tagged_addresses(pages), ct.guessed_addresses(pages)):
        found = found.union(addresses.select("capture_id", F.lit("address"), collapse_ws(F.lower("raw"))))
    return found.where(~is_blank("value"))


def company_contact_history(spark: SparkSession, base: str) -> DataFrame:
    """Per company, every contact detail its pages have shown, from when to when, and whether a current page still does.

    Sightings are first reduced to one for each page address, so that a company's share of the pages doesn't matter.
    """
    captures = _captures(spark, base)
    pages = materialize(spark, parsed_pages(spark, base, keep=("url", "metadata", "fetched_at"), keep_html=True).withColumn("ld_items", J.page_items()))
    current = captures.groupBy("url").agg(F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"))
    who = pages.select("capture_id", "url", "fetched_at", company_col().alias("company")).where("company IS NOT NULL")
    who = who.join(current.select("capture_id", F.lit(True).alias("current")), "capture_id", "left")
    seen = contact_details(spark, base, pages).join(who, "capture_id").groupBy("company", "kind", "value", "url").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.max("current").alias("current"))
    return seen.groupBy("company", "kind", "value").agg(
        F.count(F.lit(1)).alias("pages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.coalesce(F.max("current"), F.lit(False)).alias("current"))


def company_contact_directory(spark: SparkSession, base: str) -> DataFrame:
    """Per company, all distinct emails (lower-cased) and normalised phones of its pages.

    Values are made distinct per company before they are gathered, so a
    company owning a large share of the pages only gathers its own distinct
    addresses and numbers (the output row itself), never one entry per page.
    """
    pages = materialize(spark, parsed_pages(spark, base, keep=("url", "metadata"), keep_html=True))
    company_id = F.when(~is_blank(C.first_meta("company_id")), C.first_meta("company_id"))
    who = pages.select("capture_id", "url", F.coalesce(company_id, host_col()).alias("company"),
                       ct.emails_col(F.col("html")).alias("emails")).filter(F.col("company").isNotNull())
    mails = (who.select("company", F.explode("emails").alias("v")).select("company", F.lower("v").alias("v"))
             .distinct().groupBy("company").agg(F.array_sort(F.collect_list("v")).alias("emails")))
    phones = phones_of(spark, base, pages).filter((F.col("kind") == "phone") & F.col("normalized"))
    nums = (phones.join(who.select("capture_id", "company"), "capture_id").select("company", F.col("number").alias("v"))
            .distinct().groupBy("company").agg(F.array_sort(F.collect_list("v")).alias("phones")))
    counts = who.groupBy("company").agg(F.count_distinct("url").alias("pages"))
    empty = F.array().cast("array<string>")
    return (counts.join(mails, "company", "left").join(nums, "company", "left")
            .select("company", "pages", F.coalesce("emails", empty).alias("emails"),
                    F.coalesce("phones", empty).alias("phones"))
            .filter((F.size("emails") > 0) | (F.size("phones") > 0)))


# --------------------------------------------------------------------------
# identity and duplicates
# --------------------------------------------------------------------------

def document_ids(spark: SparkSession, base: str) -> DataFrame:
    cap = _captures(spark, base)
    cid = C.first_meta("company_id")
    company = F.when(~is_blank(cid), cid)
    norm = normalize_url(F.col("url"))
    return cap.select("capture_id", "url", company.alias("company_id"), norm.alias("norm_url"),
                      document_id(company, norm).alias("document_id"))


def duplicate_content(spark: SparkSession, base: str) -> DataFrame:
    cap = _captures(spark, base)
    newest = cap.groupBy("url").agg(F.max_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"))
    picked = cap.join(newest.select("capture_id"), "capture_id", "left_semi")
    texts = C.with_body_text(C.page_elements(C.admitted_pages(picked))).filter(F.col("text").isNotNull())
    return texts.groupBy(F.sha1("text").alias("content_sha1")).agg(
        F.array_sort(F.collect_set("url")).alias("urls")).withColumn("count", F.size("urls").cast("int")).filter(
        F.col("count") >= 2)


def host_document_stats(spark: SparkSession, base: str) -> DataFrame:
    """Indexable documents and words per host and first declared language."""
    pages = parsed_pages(spark, base, keep=("url", "metadata", "fetched_at"))
    langs, _ = lg.declared_languages_cols(J.page_items())
    cid = C.first_meta("company_id")
    company = F.when(~is_blank(cid), cid)
    norm = normalize_url(F.col("url"))
    docs = pages.select(
        "capture_id", "fetched_at", C.scoped_text_col().alias("text"),
        document_id(company, norm).alias("document_id"),
        authority_host(url_part(norm, "authority")).alias("host"),
        F.get(langs, 0).alias("language"),
    ).filter(F.length(strip_ws(F.coalesce("text", F.lit("")))) >= 50).filter(F.col("document_id").isNotNull())
    latest = docs.groupBy("document_id").agg(
        F.max_by(F.struct("host", "language", "text"), F.struct("fetched_at", "capture_id")).alias("d"))
    return latest.groupBy(F.col("d.host").alias("host"), F.col("d.language").alias("language")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(word_count(F.col("d.text"))).cast("long").alias("words"))


DOCUMENT_IDS_SQL = """
WITH p AS (
  SELECT capture_id, url,
         CASE WHEN trim(metadata['company_id'][1]) <> '' THEN metadata['company_id'][1] END AS company_id,
         regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS u
  FROM captures),
parts AS (
  SELECT *, lower(regexp_extract(u, '^([A-Za-z][A-Za-z0-9+.\\-]*)://', 1)) AS scheme,
         lower(regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1)) AS auth,
         regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) AS path,
         regexp_extract(u, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*[^?#]*(\\?[^#]*)?', 1) AS query,
         regexp_matches(u, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*[^?#]*(\\?[^#]*)?(#.*)?$') AS shaped
  FROM p),
n AS (
  SELECT *, CASE WHEN shaped AND scheme IN ('http', 'https') AND auth <> '' THEN
              scheme || '://' ||
              CASE WHEN scheme = 'http' AND suffix(auth, ':80') THEN auth[1:length(auth) - 3]
                   WHEN scheme = 'https' AND suffix(auth, ':443') THEN auth[1:length(auth) - 4]
                   ELSE auth END ||
              CASE WHEN path = '' THEN '/' ELSE path END || query END AS norm_url
  FROM parts)
SELECT capture_id, url, company_id, norm_url,
       CASE WHEN norm_url IS NOT NULL THEN sha1(coalesce(company_id, '') || '|' || norm_url) END AS document_id
FROM n
"""
