"""Charset resolution and byte decoding for captured bodies.

The candidate charset labels come from response metadata; the first label
that names a text codec known to Python wins, else UTF-8. Invalid byte
sequences become U+FFFD. Names are reported in their IANA/Java canonical
spelling so that they read the same as the HTTP headers they came from.
"""

from __future__ import annotations

import codecs
import re

# Python codec name -> canonical (IANA / Java) charset name.
CANONICAL_NAMES = {
    "utf-8": "UTF-8",
    "cp1252": "windows-1252",
    "iso8859-1": "ISO-8859-1",
    "latin-1": "ISO-8859-1",
    "ascii": "US-ASCII",
    "utf-16": "UTF-16",
    "utf-16-le": "UTF-16LE",
    "utf-16-be": "UTF-16BE",
    "utf-32": "UTF-32",
    "iso8859-15": "ISO-8859-15",
    "iso8859-2": "ISO-8859-2",
    "cp1250": "windows-1250",
    "cp1251": "windows-1251",
    "koi8-r": "KOI8-R",
    "shift_jis": "Shift_JIS",
    "euc_jp": "EUC-JP",
    "gb2312": "GB2312",
    "gbk": "GBK",
    "big5": "Big5",
    "euc_kr": "EUC-KR",
}

_CHARSET_RE = re.compile(r"charset\s*=\s*([^;]*)", re.IGNORECASE)


def label_of(value: str | None) -> str | None:
    """The charset label of one header value: text after charset=, else the whole value."""
    if value is None:
        return None
    m = _CHARSET_RE.search(value)
    label = m.group(1) if m else value
    label = label.strip().strip("\"'").strip()
    return label or None


def lookup(label: str | None) -> str | None:
    """Python codec name for a label, or None when it names no text codec."""
    if not label:
        return None
    try:
        info = codecs.lookup(label)
    except (LookupError, ValueError):
        return None
    if not getattr(info, "_is_text_encoding", True):
        return None
    return info.name


def canonical(codec_name: str) -> str:
    return CANONICAL_NAMES.get(codec_name, codec_name.upper())


def decode(content: bytes | None, labels) -> tuple[str, str | None, bool]:
    """Decode bytes with the first usable label; returns (charset, text, replaced)."""
    codec = None
    for value in labels:
        codec = lookup(label_of(value))
        if codec:
            break
    if codec is None:
        codec = "utf-8"
    if content is None:
        return canonical(codec), None, False
    try:
        return canonical(codec), content.decode(codec), False
    except UnicodeDecodeError:
        return canonical(codec), content.decode(codec, errors="replace"), True
    except Exception:
        return "UTF-8", content.decode("utf-8", errors="replace"), True
