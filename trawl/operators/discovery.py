"""Discovery: links, redirects, sitemaps, robots.txt rules and frontier expansion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.functions.text import is_blank, strip_ws
from trawl.functions.urls import resolve_url, url_part
from trawl.operators.frontier import is_seed, plan_host
from trawl.operators.urlrules import clean_host, lower_host
from trawl.session import cut

SKIPPED_HREF = r"(?i)^(javascript:|mailto:|tel:|#)"


# --------------------------------------------------------------------------
# links
# --------------------------------------------------------------------------

def outlinks(elements: DataFrame, cap: int | None = 200) -> DataFrame:
    """Followable a[href] links of each page, resolved against the page url.

    Skips hrefs that are empty or start with javascript:, mailto:, tel: or #.
    Keeps the first ``cap`` per page, or all if it is None (repeats stay); position is 0-based.
    Input: capture_id, url, page. Columns: capture_id, position, src_url, href, dst_url.
    """
    kept = F.filter(
        F.col("page.anchors"),
        lambda h: (strip_ws(h) != "") & ~F.regexp_like(strip_ws(h), F.lit(SKIPPED_HREF)),
    )
    return (
        elements.select("capture_id", F.col("url").alias("src_url"), (kept if cap is None else F.slice(kept, 1, cap)).alias("hrefs"))
        .select("capture_id", "src_url", F.posexplode("hrefs").alias("position", "href"))
        .select(
            "capture_id", F.col("position").cast("int").alias("position"), "src_url", "href",
            resolve_url(strip_ws(F.col("src_url")), strip_ws(F.col("href"))).alias("dst_url"),
        )
    )


def link_indegree(links: DataFrame) -> DataFrame:
    """Per linked url: distinct linking pages and hosts, and all link rows.

    Counted in steps, each with a partial aggregate: links of a page, pages of a host, hosts.
    """
    pages = links.groupBy("dst_url", "src_url").agg(F.count(F.lit(1)).alias("links"))
    hosts = pages.groupBy("dst_url", lower_host(F.col("src_url")).alias("host")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("links").alias("links"))
    return hosts.groupBy("dst_url").agg(F.sum("pages").alias("pages"), F.count("host").alias("hosts"), F.sum("links").alias("links"))


def host_link_graph(links: DataFrame) -> DataFrame:
    """Weighted host-to-host graph; links whose target has no host are skipped."""
    x = links.select(lower_host(F.col("src_url")).alias("src_host"),
                     lower_host(F.col("dst_url")).alias("dst_host"), "src_url")
    return x.filter(F.col("dst_host").isNotNull() & F.col("src_host").isNotNull()).groupBy(
        "src_host", "dst_host").agg(F.count(F.lit(1)).alias("links"), F.count_distinct("src_url").alias("pages"))


def redirect_targets(captures: DataFrame) -> DataFrame:
    """Per redirected url, the absolute target of its newest 3xx capture with a Location."""
    loc = F.get(F.col("metadata")["Location"], 0)
    r = captures.filter(F.col("http_status").between(300, 399) & ~is_blank(loc)).select(
        "url", "capture_id", "http_status", "fetched_at", strip_ws(loc).alias("location"))
    newest = r.groupBy("url").agg(F.max_by(F.struct("capture_id", "http_status", "location"),
                                           F.struct("fetched_at", "capture_id")).alias("c"))
    target = resolve_url(strip_ws(F.col("url")), F.col("c.location"))
    return newest.select(
        "url", F.col("c.capture_id").alias("capture_id"), F.col("c.http_status").alias("http_status"),
        target.alias("target"),
    ).withColumn("same_host", F.coalesce(lower_host(F.col("target")) == lower_host(F.col("url")), F.lit(False)))


# --------------------------------------------------------------------------
# sitemaps
# --------------------------------------------------------------------------

_SITEMAP_SCHEMA = (
    "url array<struct<loc: string, lastmod: array<string>>>, "
    "sitemap array<struct<loc: string, lastmod: array<string>>>, _corrupt_record string"
)
_ROOT_RE = r"(?s)^\s*(?:<\?.*?\?>\s*)?(?:<!--.*?-->\s*|<!DOCTYPE[^>]*>\s*)*<(?:[\w.\-]+:)?(urlset|sitemapindex)[\s>/]"


def sitemap_urls(sitemaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expand sitemap files into (sitemap_url, kind, loc, lastmod); plus unparseable files.

    ``from_xml`` parses each file with a fixed schema (namespaces ignored,
    CDATA and entities handled); a file that is not well-formed XML lands in
    the corrupt-record column and is quarantined.
    """
    x = sitemaps.select(
        F.col("url").alias("sitemap_url"), "host", "body",
        F.from_xml("body", _SITEMAP_SCHEMA, {"ignoreNamespace": "true", "mode": "PERMISSIVE"}).alias("x"),
        F.regexp_extract("body", _ROOT_RE, 1).alias("root"),
    )
    bad_cond = F.col("x").isNull() | F.col("x._corrupt_record").isNotNull() | (F.col("root") == "")
    good = x.filter(~bad_cond)
    entries = F.when(F.col("root") == "urlset", F.col("x.url")).otherwise(F.col("x.sitemap"))
    kind = F.when(F.col("root") == "urlset", F.lit("url")).otherwise(F.lit("sitemap"))
    ex = good.select("sitemap_url", kind.alias("kind"), F.posexplode(entries).alias("pos", "e")).select(
        "sitemap_url", "kind", "pos", strip_ws(F.col("e.loc")).alias("loc"),
        strip_ws(F.get(F.col("e.lastmod"), 0)).alias("lastmod"))
    rows = ex.filter(F.col("loc").isNotNull() & (F.col("loc") != "")).groupBy("sitemap_url", "kind", "loc").agg(
        F.min_by("lastmod", "pos").alias("lastmod"))
    return rows, x.filter(bad_cond).select("sitemap_url", "host", "body")


def w3c_time(text: Column) -> Column:
    """The moment a W3C date-time names; missing parts take their earliest value. Null if it isn't a valid one.

    A time needs a zone; a date without time is UTC.
    """
    date, clock = r"[0-9]{4}(?:-[0-9]{2}(?:-[0-9]{2})?)?", r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:[0-9]{2})"
    day = F.concat(text, F.substring(F.lit("-01-01"), F.length(text) - 3, F.lit(6)), F.lit("T00:00:00Z"))
    full = F.when(F.regexp_like(text, F.lit(rf"\A{date}\z")), day).when(
        F.regexp_like(text, F.lit(rf"\A{clock}\z")), F.regexp_replace(text, r"(T[0-9]{2}:[0-9]{2})(?=[Z+-])", "$1:00"))
    return full.try_cast("timestamp")


def sitemap_refresh(locs: DataFrame, frontier: DataFrame, fetches: DataFrame, accepted) -> DataFrame:
    """What each page listed in sitemaps needs: 'add' if the queue lacks it, 'refetch' if it changed since its last fetch, else 'keep'.

    ``accepted(col)`` is the url filter a page must pass. Columns: url, action, lastmod (the latest valid one of all
    sitemaps), last_fetch (the latest that brought the page or said that it is unchanged).
    """
    pages = locs.where(F.col("kind") == "url").groupBy(F.col("loc").alias("url")).agg(F.max(w3c_time(F.col("lastmod"))).alias("lastmod"))
    # written before filtering, as rules would otherwise run for each listing
    pages = cut(pages, "listed-pages").where(is_seed(F.col("url")) & accepted(F.col("url")))
    known = frontier.select(strip_ws("url").alias("url")).distinct().withColumn("known", F.lit(True))
    good = F.col("http_status").between(200, 299) | (F.col("http_status") == 304)
    fetched = fetches.where(good).groupBy(strip_ws("url").alias("url")).agg(F.max("fetched_at").alias("last_fetch"))
    action = F.when(F.col("known").isNull(), "add").when(F.col("lastmod") > F.col("last_fetch"), "refetch").otherwise("keep")
    return pages.join(known, "url", "left").join(fetched, "url", "left").select("url", action.alias("action"), "lastmod", "last_fetch")


def sitemap_coverage(locs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Per host, listed page urls and how many are already in the frontier (exact, trimmed)."""
    pages = locs.filter(F.col("kind") == "url").select("loc").distinct()
    known = frontier.select(strip_ws("url").alias("loc")).distinct().withColumn("_known", F.lit(True))
    j = pages.join(known, "loc", "left")
    host = F.coalesce(lower_host(F.col("loc")), F.lit("unknown"))
    return j.groupBy(host.alias("host")).agg(
        F.count(F.lit(1)).alias("listed"), F.count_if(F.col("_known").isNotNull()).alias("known")
    ).withColumn("unknown", F.col("listed") - F.col("known"))


# --------------------------------------------------------------------------
# robots.txt
# --------------------------------------------------------------------------

_GROUP_KINDS = ("user-agent", "allow", "disallow", "crawl-delay")


def robots_lines(robots: DataFrame) -> DataFrame:
    """Recognised robots.txt lines with their group and the group's agents.

    Consecutive user-agent lines open a group (sitemap lines do not break a
    run). Group ids are a running count per file and the agents of a group are
    collected over a window of that group, so each file is read in one pass.
    Columns: robots_url, host, position, kind, value, group_id, agents
    (agents is null for sitemap lines and lines outside any group).
    """
    lines = robots.select(
        F.col("url").alias("robots_url"), "host",
        F.posexplode(F.split("body", "\r?\n", -1)).alias("position", "line"))
    bare = F.regexp_replace("line", "#.*$", "")
    field = F.lower(strip_ws(F.regexp_extract(bare, r"^([^:]*):", 1)))
    value = strip_ws(F.regexp_extract(bare, r"^[^:]*:(.*)$", 1))
    rec = lines.select("robots_url", "host", F.col("position").cast("int").alias("position"),
                       field.alias("kind"), value.alias("value")).filter(
        F.col("kind").isin(*_GROUP_KINDS, "sitemap"))
    w = Window.partitionBy("robots_url").orderBy("position")
    is_ua = F.col("kind") == "user-agent"
    grouped_kind = F.when(F.col("kind") != "sitemap", F.col("kind"))
    prev_kind = F.last(grouped_kind, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    start = (is_ua & (F.coalesce(prev_kind, F.lit("")) != "user-agent")).cast("int")
    with_gid = rec.withColumn("group_id", F.sum(start).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = Window.partitionBy("robots_url", "group_id")
    agents = F.array_distinct(F.collect_list(F.when(is_ua, F.lower("value"))).over(g))
    keep = (F.col("kind") != "sitemap") & (F.col("group_id") > 0)
    return with_gid.withColumn("agents", F.when(keep & (F.size(agents) > 0), agents)).select(
        "robots_url", "host", "position", "kind", "value",
        F.when(F.col("kind") != "sitemap", F.col("group_id")).alias("group_id"), "agents")


def _delay_text(value: Column) -> Column:
    numeric = F.regexp_like(value, F.lit(r"^[0-9]+(\.[0-9]+)?$|^\.[0-9]+$"))
    return F.when(numeric, F.when(value.cast("double") > 30, F.lit("30")).otherwise(value))


def robots_rules(robots: DataFrame) -> DataFrame:
    """Rule table: one row per allow/disallow/crawl-delay line per agent, plus sitemap lines."""
    lines = robots_lines(robots)
    kind = F.col("kind")
    value = F.when(kind == "crawl-delay", _delay_text(F.col("value"))).otherwise(F.col("value"))
    wanted = ((kind == "sitemap")
              | (kind.isin("allow", "disallow", "crawl-delay") & F.col("agents").isNotNull()
                 & ~((kind == "disallow") & (F.col("value") == ""))))
    agents = F.when(kind == "sitemap", F.array(F.lit(None).cast("string"))).otherwise(F.col("agents"))
    rows = lines.filter(wanted).select("robots_url", "host", F.explode(agents).alias("agent"), "position", "kind",
                                       value.alias("value"))
    rows = rows.filter(F.col("value").isNotNull()).dropDuplicates(["robots_url", "host", "position", "agent"])
    return rows.drop("robots_url")


def _pattern_regex(value: Column) -> Column:
    anchored = value.endswith("$")
    body = F.regexp_replace(value, r"\$$", "")
    quoted = F.transform(F.split(body, r"\*", -1),
                         lambda p: F.concat(F.lit(r"\Q"), F.replace(p, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    return F.concat(F.lit("^"), F.array_join(quoted, ".*"), F.when(anchored, F.lit("$")).otherwise(F.lit("")))


def host_robots_policy(robots: DataFrame, agent: str = "friendlybot") -> DataFrame:
    """Per host, the rules of the groups used by ``agent`` (else '*') and their crawl delay.

    One pass: a window per host tells whether any group names the agent, the
    chosen groups' lines are filtered, and one aggregate per host collects the
    rules (bounded by the file size) and the largest crawl delay.
    Columns: host, rules array<struct<value, allow, plain, regex>>, crawl_delay_s.
    """
    lines = robots_lines(robots).filter(F.col("agents").isNotNull()).withColumn("host", F.lower("host"))
    me = agent.lower()
    named = F.array_contains("agents", F.lit(me))
    star = F.array_contains("agents", F.lit("*"))
    h = Window.partitionBy("host")
    flagged = (lines.withColumn("_any_named", F.max(named.cast("int")).over(h) == 1)
               .withColumn("_any_star", F.max(star.cast("int")).over(h) == 1))
    chosen = flagged.filter(F.when(F.col("_any_named"), named).when(F.col("_any_star"), star)
                            .otherwise(F.lit(False)))
    is_rule = F.col("kind").isin("allow", "disallow") & ~((F.col("kind") == "disallow") & (F.col("value") == ""))
    rule_struct = F.struct(
        F.col("position"), F.col("value"), (F.col("kind") == "allow").alias("allow"),
        (~F.col("value").contains("*") & ~F.col("value").endswith("$")).alias("plain"),
        _pattern_regex(F.col("value")).alias("regex"))
    delay = F.when(F.col("kind") == "crawl-delay", _delay_text(F.col("value")).cast("double"))
    per_host = chosen.groupBy("host").agg(
        F.array_distinct(F.collect_list(F.when(is_rule, rule_struct))).alias("_r"),
        F.max(delay).alias("crawl_delay_s"))
    return per_host.select("host", F.transform("_r", lambda r: F.struct(
        r["value"].alias("value"), r["allow"].alias("allow"), r["plain"].alias("plain"),
        r["regex"].alias("regex"))).alias("rules"), "crawl_delay_s")


def robots_decision(path: Column, rules: Column) -> tuple[Column, Column]:
    """(allowed, matched) for a path+query under a rule array: longest match wins, allow on ties."""
    def matches(r):
        return F.when(r["plain"], path.startswith(r["value"])).otherwise(F.regexp_like(path, r["regex"]))
    hits = F.filter(F.coalesce(rules, F.array().cast(
        "array<struct<value:string,allow:boolean,plain:boolean,regex:string>>")), matches)
    best = F.array_max(F.transform(hits, lambda r: F.struct(F.length(r["value"]).alias("n"), r["allow"].alias("allow"),
                                                              r["value"].alias("value"))))
    return F.coalesce(best["allow"], F.lit(True)), best["value"]


def apply_robots(frontier: DataFrame, robots: DataFrame, agent: str = "friendlybot") -> DataFrame:
    """Whether each frontier url may be fetched under its host's robots rules."""
    policy = host_robots_policy(robots, agent)
    u = strip_ws(F.col("url"))
    path = url_part(u, "path")
    query = url_part(u, "query")
    target = F.concat(F.when(path == "", F.lit("/")).otherwise(path), query)
    urls = frontier.select("url", clean_host(F.col("url")).alias("host"), target.alias("_target"))
    j = urls.join(policy, "host", "left")
    allowed, matched = robots_decision(F.col("_target"), F.col("rules"))
    return j.select("url", "host", allowed.alias("allowed"), matched.alias("matched"), "crawl_delay_s")


def robots_blocked_due(due: DataFrame, robots: DataFrame, agent: str = "friendlybot") -> DataFrame:
    decided = apply_robots(due, robots, agent)
    return decided.groupBy("host").agg(
        F.count(F.lit(1)).alias("due"),
        F.count_if(~F.col("allowed")).alias("blocked"),
        F.max("crawl_delay_s").alias("crawl_delay_s"),
    )


def host_politeness(due: DataFrame, robots: DataFrame, delay_s: float = 1.0, agent: str = "friendlybot") -> DataFrame:
    """Per host, the planned time between requests against the crawl delay that its robots files ask for.

    ``planned_s`` and ``polite_s`` are the seconds from the first to the last due request at the planned
    and at the longer of both delays.
    """
    hosts = due.groupBy(F.lower(plan_host()).alias("host")).agg(F.count("*").alias("due"))
    asked = host_robots_policy(robots, agent).select("host", "crawl_delay_s")
    planned, gaps = F.lit(float(delay_s)), F.col("due") - 1
    return hosts.join(asked, "host", "left").select(
        "host", "due", planned.alias("planned_delay_s"), "crawl_delay_s", F.coalesce(F.col("crawl_delay_s") > planned, F.lit(False)).alias("too_fast"),
        (gaps * planned).alias("planned_s"), (gaps * F.greatest(planned, "crawl_delay_s")).alias("polite_s"))


# --------------------------------------------------------------------------
# frontier expansion
# --------------------------------------------------------------------------

def expand_frontier(frontier: DataFrame, links: DataFrame, accepted, max_depth: int = 2) -> DataFrame:
    """Grow the frontier from its depth-0 urls through links, keeping minimum depths.

    ``links`` has src_url and dst_url; ``accepted(col)`` is the url filter a
    target must pass. One join per round; each round's level is written
    to a table so the lineage stays flat; a round that adds nothing stops the loop
    (cycles terminate because reached urls are anti-joined away).
    """
    start = (frontier.filter(F.coalesce(F.col("depth"), F.lit(0)) == 0)
             .select(strip_ws("url").alias("url")).distinct().withColumn("depth", F.lit(0)))
    edges = (links.select(strip_ws("src_url").alias("src"), F.col("dst_url").alias("dst"))
             .filter(F.col("dst").isNotNull()).distinct())
    # written before filtering: a filter pushed below the projection would repeat the
    # link resolution inside every rule condition
    edges = cut(edges, "expand_edges")
    edges = cut(edges.filter(accepted(F.col("dst"))), "expand_edges")
    reached = cut(start, "expand_level")
    level = reached
    for d in range(1, max_depth + 1):
        nxt = (level.join(edges, level["url"] == edges["src"]).select(F.col("dst").alias("url")).distinct()
               .join(reached.select("url"), "url", "left_anti").withColumn("depth", F.lit(d)))
        nxt = cut(nxt, "expand_level")
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt)
        level = nxt
    return reached.select("url", F.col("depth").cast("int").alias("depth"))

