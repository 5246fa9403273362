"""Single-pass HTML parser that turns one page into queryable parts.

This is the only place where page markup is walked row by row. It is called
inside Spark tasks (see ``trawl.operators.content.page_elements``) on Arrow
batches, and returns plain Python dicts that map one-to-one onto
``PAGE_SCHEMA``. Everything downstream (body text, content regions, meta
fields, links, JSON-LD, addresses) is computed with Spark column expressions
over that struct.

The tree rules follow the HTML living standard where it matters for text
extraction: void elements never open, an open ``p`` is closed by the next
block-level start tag, ``li``/``dt``/``dd`` close their open sibling, and an
end tag closes everything down to its matching open element. Script and
style bodies are raw text and never produce tags or links.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
# Block-level elements: they close an open <p> and split text segments.
BLOCK = frozenset(
    """address article aside blockquote details dialog dd div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section table tbody thead tfoot tr td th caption ul center noscript body html head
    title option select textarea""".split()
)
P_CLOSERS = BLOCK - frozenset("body html head title option select textarea td th tr tbody thead tfoot caption dd dt li".split()) | {"li", "dd", "dt"}
SCOPE_STOP = frozenset("table td th caption button html marquee object template".split())
#: Elements that can stand in a head; any other one ends it.
IN_HEAD = {"html", "head", "title", "meta", "link", "script", "style", "base", "noscript", "template"}
INVISIBLE = frozenset(["style", "script", "noscript"])
EXCLUDED_REGION = frozenset(["header", "footer", "nav", "form"])
BOILER = frozenset(["header", "footer", "nav", "form", "aside"])
CONTENT_CLASS_WORDS = ("content", "post", "article")
FULLTEXT_BLOCKS = frozenset(["p", "div", "li"])
# Full texts of p/div/li are kept only below this many non-space characters:
# longer blocks cannot be address-like lines (collapsing white space never
# removes a non-space character), and skipping them bounds the output of
# deeply nested markup.
BLOCK_TEXT_LIMIT = 400


class _Elem:
    __slots__ = ("tag", "include", "collectors")

    def __init__(self, tag, include):
        self.tag = tag
        self.include = include
        self.collectors = []


class PageParser(HTMLParser):
    """Collects text nodes, segments, tags and attributes of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Elem] = []
        self.counts = {"body": 0, "include": 0, "exclude": 0, "invisible": 0, "a": 0,
                       "table": 0, "boiler": 0, "head": 0}
        self.seen_body = False
        self.lang = None
        self.seen_html = False
        self.titles: list[str] = []
        self.h1s: list[str] = []
        self.metas: list[dict] = []
        self.links: list[dict] = []
        self.anchors: list[str] = []
        self.scripts: list[dict] = []
        self.props: list[dict] = []
        self.nodes: list[list] = []          # [text, body, scoped]
        self.segments: list[dict] = []
        self.addresses: list[str] = []
        self.blocks: list[str] = []
        self._seg_parts: list[str] = []
        self._seg_chars = 0
        self._seg_link = 0
        self._texts: list[str] = []   # visible text pieces in document order
        self._solid = [0]             # prefix counts of their non-space characters
        self._open_tags: dict[str, int] = {}
        self._addresses_open = 0
        self._script = None
        self._title_parts = None
        self._data: list[str] = []    # text since the last tag or comment: one text node

    # -- state helpers -------------------------------------------------
    def _push(self, tag, attrs):
        include = False
        if tag in ("article", "main", "section"):
            include = True
        elif tag == "div":
            cls = (attrs.get("class") or "").lower()
            include = any(w in cls for w in CONTENT_CLASS_WORDS)
        e = _Elem(tag, include)
        self.stack.append(e)
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1
        c = self.counts
        if tag == "body":
            c["body"] += 1
        if tag == "head":
            c["head"] += 1
        if include:
            c["include"] += 1
        if tag in EXCLUDED_REGION:
            c["exclude"] += 1
        if tag in INVISIBLE:
            c["invisible"] += 1
        if tag == "a":
            c["a"] += 1
        if tag == "table":
            c["table"] += 1
        if tag in BOILER:
            c["boiler"] += 1
        return e

    def _pop(self):
        e = self.stack.pop()
        tag = e.tag
        self._open_tags[tag] -= 1
        c = self.counts
        if tag == "body":
            c["body"] -= 1
        if tag == "head":
            c["head"] -= 1
        if e.include:
            c["include"] -= 1
        if tag in EXCLUDED_REGION:
            c["exclude"] -= 1
        if tag in INVISIBLE:
            c["invisible"] -= 1
        if tag == "a":
            c["a"] -= 1
        if tag == "table":
            c["table"] -= 1
        if tag in BOILER:
            c["boiler"] -= 1
        for col in e.collectors:
            self._close_collector(col)
        if tag == "script" and self._script is not None:
            self.scripts.append({"type": self._script[0], "text": "".join(self._script[1])})
            self._script = None
        if tag == "title" and self._title_parts is not None:
            self.titles.append("".join(self._title_parts))
            self._title_parts = None

    def _close_collector(self, col):
        kind, idx, start = col
        end = len(self._texts)
        if kind == "block":
            if self._solid[end] - self._solid[start] < BLOCK_TEXT_LIMIT:
                self.blocks[idx] = " ".join(self._texts[start:end])
        elif kind == "address":
            self._addresses_open -= 1
            self.addresses[idx] = "".join(self._texts[start:end])
        elif kind == "h1":
            self.h1s[idx] = "".join(self._texts[start:end])
        elif kind == "prop":
            self.props[idx]["text"] = " ".join(self._texts[start:end])

    def _close_through(self, tag):
        if not self._open_tags.get(tag):
            return False
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._pop()
                return True
        return False

    def _in_scope(self, tag, stop):
        if not self._open_tags.get(tag):
            return False
        for e in reversed(self.stack):
            if e.tag == tag:
                return True
            if e.tag in stop:
                return False
        return False

    def _flush_segment(self):
        if self._seg_parts:
            text = " ".join(self._seg_parts)
            if text.strip():
                c = self.counts
                self.segments.append({
                    "text": text,
                    "chars": self._seg_chars,
                    "link_chars": self._seg_link,
                    "boiler": c["boiler"] > 0,
                    "tabular": c["table"] > 0,
                    "scoped": c["include"] > 0 and c["exclude"] == 0,
                    "body": c["body"] > 0,
                })
        self._seg_parts = []
        self._seg_chars = 0
        self._seg_link = 0

    # -- HTMLParser callbacks -------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._end_text()
        self._start(tag, attrs, self_closing=False)

    def handle_startendtag(self, tag, attrs):
        self._end_text()
        self._start(tag, attrs, self_closing=True)

    def _start(self, tag, attr_list, self_closing):
        attrs = {}
        for k, v in attr_list:
            if k not in attrs:
                attrs[k] = "" if v is None else v
        if tag in BLOCK:
            self._flush_segment()
        if tag not in IN_HEAD and self._open_tags.get("head") and not self.counts["invisible"]:
            self._close_through("head")
        if tag in P_CLOSERS and self._in_scope("p", SCOPE_STOP | {"button"}):
            self._close_through("p")
        if tag == "li" and self._in_scope("li", SCOPE_STOP | {"ul", "ol"}):
            self._close_through("li")
        if tag in ("dt", "dd"):
            for t in ("dt", "dd"):
                if self._in_scope(t, SCOPE_STOP | {"dl"}):
                    self._close_through(t)
        if tag == "html":
            if not self.seen_html:
                self.seen_html = True
                self.lang = attrs.get("lang")
            return
        if tag == "body":
            if self.seen_body:
                return
            self.seen_body = True
        if tag == "meta":
            self.metas.append({
                "name": attrs.get("name"), "property": attrs.get("property"),
                "itemprop": attrs.get("itemprop"), "http_equiv": attrs.get("http-equiv"),
                "content": attrs.get("content"), "value": attrs.get("value"),
            })
        elif tag == "link":
            self.links.append({"rel": attrs.get("rel"), "href": attrs.get("href")})
        elif tag == "a" and "href" in attrs:
            self.anchors.append(attrs["href"])
        elif tag == "br" and self._addresses_open:
            self._add_text("\n")
        if "itemprop" in attrs or tag == "time":
            self.props.append({
                "tag": tag, "itemprop": attrs.get("itemprop"), "content": attrs.get("content"),
                "datetime": attrs.get("datetime"), "text": None,
            })
            prop_index = len(self.props) - 1
        else:
            prop_index = None
        if tag in VOID:
            return
        e = self._push(tag, attrs)
        if tag == "script":
            self._script = (attrs.get("type"), [])
        elif tag == "title":
            self._title_parts = []
        if tag in FULLTEXT_BLOCKS:
            self.blocks.append(None)
            e.collectors.append(("block", len(self.blocks) - 1, len(self._texts)))
        elif tag == "address":
            self.addresses.append(None)
            self._addresses_open += 1
            e.collectors.append(("address", len(self.addresses) - 1, len(self._texts)))
        if tag == "h1":
            self.h1s.append("")
            e.collectors.append(("h1", len(self.h1s) - 1, len(self._texts)))
        if prop_index is not None:
            e.collectors.append(("prop", prop_index, len(self._texts)))

    def handle_comment(self, data):
        self._end_text()

    def handle_endtag(self, tag):
        self._end_text()
        if tag in BLOCK:
            self._flush_segment()
        if tag in ("html", "body", "head") and tag != "head":
            return
        if tag == "br":
            if self._addresses_open:
                self._add_text("\n")
            return
        self._close_through(tag)

    def handle_data(self, data):
        self._data.append(data)

    def _end_text(self):
        """Take in the text node that ends here; the base class may deliver it in pieces."""
        data = "".join(self._data)
        self._data.clear()
        if not data:
            return
        if self._script is not None and self.stack and self.stack[-1].tag == "script":
            self._script[1].append(data)
            return
        if self._title_parts is not None and self.stack and self.stack[-1].tag == "title":
            self._title_parts.append(data)
        c = self.counts
        if c["invisible"] > 0:
            return
        in_title = self._title_parts is not None
        self.nodes.append([data, c["body"] > 0 and not in_title,
                           c["include"] > 0 and c["exclude"] == 0])
        if not in_title and c["head"] == 0:
            self._seg_parts.append(data)
            n = len(data.strip())
            self._seg_chars += n
            if c["a"] > 0:
                self._seg_link += n
        self._add_text(data)

    def _add_text(self, data):
        self._texts.append(data)
        self._solid.append(self._solid[-1] + len("".join(data.split())))

    def finish(self) -> dict:
        self.close()
        self._end_text()
        self._flush_segment()
        while self.stack:
            self._pop()
        if not self.seen_body:
            for n in self.nodes:
                n[1] = True
            for s in self.segments:
                s["body"] = True
        return {
            "lang": self.lang,
            "titles": self.titles,
            "h1s": [h for h in self.h1s],
            "metas": self.metas,
            "links": self.links,
            "anchors": self.anchors,
            "scripts": self.scripts,
            "props": self.props,
            "nodes": [{"text": t, "body": b, "scoped": s} for t, b, s in self.nodes],
            "segments": self.segments,
            "addresses": [a for a in self.addresses if a is not None],
            "blocks": [b for b in self.blocks if b is not None],
        }


def parse_page(html: str | None) -> dict | None:
    """Parse one page; returns None for a null page."""
    if html is None:
        return None
    p = PageParser()
    try:
        p.feed(html)
        return p.finish()
    except Exception:
        # A parser failure keeps what was collected up to that point.
        try:
            return p.finish()
        except Exception:
            return None
