"""Ingest rules on small hand-built rows and against a plain-Python twin over the logs."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pageledger.config import Site
from pageledger.functions.text import clamp_text, clamp_units

BLOG = Site(origin="https://blog.example.com")

PATH_CASES = [
    ("", "/"),
    ("   ", "/"),
    (None, "/"),
    ("about", "/about/"),
    ("/a//b?x=1#y", "/a/b/"),
    ("https://h.example/a?q=1", "/a/"),
    ("https:/h.example/a", "/a/"),
    ("//h.example/a", "/a/"),
    ("/docs/INDEX.HTM", "/docs/"),
    ("/docs/_index", "/docs/"),
    ("/en", "/"),
    ("/EN/index.html", "/"),
    ("/zh-tw/Post", "/Post/"),
    ("/en/en/x", "/en/x/"),
    ("/english", "/english/"),
    ("/fr/x", "/fr/x/"),
    ("/docs/index/", "/docs/index/"),
    ("/file.pdf", "/file.pdf/"),
    ("//", "/https:/"),
    ("https://h.example/posts/東京-x/", "/posts/%E6%9D%B1%E4%BA%AC-x/"),
    ("/posts/東京-x/", "/posts/東京-x/"),
    ("https://h.example/a/./b/../c", "/a/c/"),
    ("  /tags/\t", "/tags/"),
    ("https://h.example", "/"),
]


REFERRER_CASES = [
    (None, None),
    ("", None),
    ("google.com/x", None),
    ("about:blank", None),
    ("http://blog.example.com:8080/x", "(internal)"),
    ("https://www.blog.example.com/", "www.blog.example.com"),
    ("https://WWW.Google.com/search?q=a", "www.google.com"),
    ("android-app://com.google.android.gm/", "com.google.android.gm"),
    ("https://user:pw@news.example/p", "news.example"),
    ("https://bad host/", None),
]


def test_clamp_counts_utf16_units(spark):
    values = ["x" * 600, "🍜" * 300, "a" + "🍜" * 300]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(clamp_units(F.col("s"))).collect()]
    assert got == [clamp_text(v) for v in values]
    assert got[0] == "x" * 512 and got[1] == "🍜" * 256 and got[2].endswith("�")


# --- a plain-Python twin of the path rules, run over every reported path --------

_WS = " \t\n\x0b\x0c\r   -     　﻿"
_SPECIAL = {"http", "https", "ws", "wss", "ftp", "file"}


def _js_trim(s: str) -> str:
    return re.sub(rf"^[{_WS}]+|[{_WS}]+\Z", "", s)


def _encode(path: str) -> str:
    out = []
    for ch in path:
        if ord(ch) < 0x21 or ord(ch) > 0x7E or ch in '"<>`{}':
            out.append("".join(f"%{b:02X}" for b in ch.encode("utf-8")))
        else:
            out.append(ch)
    return "".join(out)


def _dots(path: str) -> str:
    if not re.search(r"(^|/)(\.|%2[eE]){1,2}(/|\Z)", path) or not path.startswith("/"):
        return path
    segs = path[1:].split("/")
    out: list[str] = []
    for i, s in enumerate(segs):
        last = i == len(segs) - 1
        if re.fullmatch(r"(\.|%2[eE])(\.|%2[eE])", s):
            out = out[:-1]
            if last:
                out.append("")
        elif re.fullmatch(r"\.|%2[eE]", s):
            if last:
                out.append("")
        else:
            out.append(s)
    return "/" + "/".join(out)


def _url_path(text: str) -> str | None:
    u = re.sub(r"[\t\n\r]", "", re.sub(r"^[\x00-\x20]+|[\x00-\x20]+\Z", "", text))
    m = re.match(r"([A-Za-z][A-Za-z0-9+.\-]*):", u)
    if not m:
        return None
    scheme, rest = m.group(1).lower(), u[m.end():]
    if scheme == "file":
        path = re.match(r"[^?#]*", rest).group(0).replace("\\", "/")
        host, slash, path = path[2:].partition("/") if path.startswith("//") else ("", path[:1] == "/", path.removeprefix("/"))
        return None if re.search(r"[\x00-\x20%:<>@\[\]^|]", host) else _encode(_dots(f"/{path}"))
    if scheme in _SPECIAL:
        head = re.match(r"[^?#]*", rest).group(0)
        rest = head.replace("\\", "/") + rest[len(head):]
        rest = rest.lstrip("/")
        authority = re.match(r"[^/?#]*", rest).group(0)
        remainder = rest[len(authority):]
        hostport = authority.rsplit("@", 1)[-1]
        host, _, port = hostport.partition(":") if not hostport.startswith("[") else (hostport, "", "")
        if (not host and scheme != "file") or re.search(r"[\x00-\x20#%/:<>?@\[\\\]^|\x7f]", re.sub("%[0-9A-Fa-f]{2}", "", host)):
            return None
        if port and (not port.isdigit() or int(port) > 65535):
            return None
        path = re.match(r"[^?#]*", remainder).group(0) or "/"
    elif rest.startswith("//"):
        after = rest[2:]
        authority = re.match(r"[^/?#]*", after).group(0)
        path = re.match(r"[^?#]*", after[len(authority):]).group(0)
    else:
        return re.match(r"[^?#]*", rest).group(0)
    return _encode(_dots(path))


def python_canonical_path(value: str | None) -> str:
    raw = _js_trim(value or "")
    if raw.startswith("//"):
        raw = "https:" + raw
    source = raw
    if re.match(r"[A-Za-z][A-Za-z0-9+.\-]*://", raw):
        parsed = _url_path(raw)
        source = raw if parsed is None else (parsed or "/")
    elif re.match(r"[A-Za-z][A-Za-z0-9+.\-]*:/[^/]", raw):
        parsed = _url_path(re.sub(r"^([A-Za-z][A-Za-z0-9+.\-]*:/)", r"\1/", raw))
        source = raw if parsed is None else (parsed or "/")
    if not source:
        return "/"
    path = re.split(r"[?#]", source, maxsplit=1)[0]
    if not path.startswith("/"):
        path = "/" + path
    path = re.sub("/+", "/", path)
    path = re.sub(r"(?i)/index\.html?\Z", "/", path)
    path = re.sub(r"(?i)/index\Z", "/", path)
    path = re.sub(r"(?i)/_index\Z", "/", path)
    m = re.fullmatch(r"(?i)/(zh-cn|zh-tw|en)(/[^\n\r  ]*)?", path)
    if m:
        path = m.group(2) or "/"
    if path != "/" and not path.endswith("/"):
        path += "/"
    return clamp_text(path)


def test_a_long_value_is_computed_once(spark):
    path = F.reverse(F.col("path"))
    assert str(clamp_units(path)).count("reverse(") == 1


NUMBER_CASES = [
    ('{"path":1.5,"x":{"path":2.5}}', "1.5"),
    ('{"path":1.50,"x":[{"path":1.5}]}', "1.50"),
    ('{"x":{"y":{"path":2.5},"path":3.5},"path":-1e3}', "-1e3"),
    ('{"path":2.5,"path":7.10}', "7.10"),
    ('{"note":"\\"path\\":9.5 }","path": 4.0 }', "4.0"),
    ('{"path":12345678901234567890123456789012345678901}', "12345678901234567890123456789012345678901"),
    ('{"path":0.0,"x":{"path":2.5}}', "/"),
    ('{"x":{"path":2.5}}', "/"),
]
