"""Markup and mail parsing with Python's standard library, as Arrow-batched pandas functions.

Spark has no HTML or MIME parser, so these run in Python workers, one batch of rows at a time.
"""

from __future__ import annotations

import re
from email import policy
from email.parser import BytesParser
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql.functions import pandas_udf

SKIPPED = {"script", "style", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose start ends an open element of the first set, unless one of the second set lies between.
_AFTER_P = (({"p"}, {"button", "table", "td", "th", "caption", "object"}),)
IMPLIED_ENDS = {
    **dict.fromkeys("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(), _AFTER_P),
    "li": (({"li"}, {"ul", "ol"}), *_AFTER_P),
    "dt": (({"dt", "dd"}, {"dl"}), *_AFTER_P),
    "dd": (({"dt", "dd"}, {"dl"}), *_AFTER_P),
    "option": (({"option"}, {"select"}),),
    "td": (({"td", "th"}, {"tr", "table"}),),
    "th": (({"td", "th"}, {"tr", "table"}),),
    "tr": (({"tr"}, {"table"}),),
}
_SPACE = re.compile(r"[\s ]+")


def collapse(text: str) -> str:
    return _SPACE.sub(" ", text).strip()


class _TextParser(HTMLParser):
    """Collects text nodes outside skipped elements; optionally only inside the first element of a class."""

    def __init__(self, css_class: str | None = None):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.stack: list[str] = []
        self.skip_depth = 0
        self.parts: list[str] = []
        self.target_depth: int | None = None
        self.found = False
        self.done = False

    def handle_starttag(self, tag, attrs):
        for closed, bounds in IMPLIED_ENDS.get(tag, ()):
            inner = next((t for t in reversed(self.stack) if t in closed or t in bounds), None)
            if inner in closed:
                self.handle_endtag(inner)
        if self.css_class and not self.found and self.css_class in (dict(attrs).get("class") or "").split():
            self.found = True
            if tag in VOID:
                self.done = True
            else:
                self.target_depth = len(self.stack) + 1
        if tag in VOID:
            return
        self.stack.append(tag)
        if tag in SKIPPED:
            self.skip_depth += 1

    def handle_startendtag(self, tag, attrs):
        # a slash before the bracket ends no HTML element
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            if top in SKIPPED:
                self.skip_depth -= 1
            if self.target_depth is not None and len(self.stack) < self.target_depth:
                self.done = True
                self.target_depth = None
            if top == tag:
                break

    def handle_data(self, data):
        if self.skip_depth:
            return
        if self.css_class:
            if self.found and not self.done and self.target_depth is not None:
                self.parts.append(data)
        else:
            self.parts.append(data)


def extract_text(html: str | None, css_class: str | None = None) -> str | None:
    """Readable text of a page, or of the first element carrying ``css_class`` (None when absent)."""
    if html is None:
        return None
    p = _TextParser(css_class)
    p.feed(html)
    p.close()
    if css_class and not p.found:
        return None
    return collapse("".join(p.parts))


def page_text_udf():
    """Pandas UDF: readable text of an HTML column (built on the driver when called)."""

    @pandas_udf("string")
    def _udf(html: pd.Series) -> pd.Series:
        return html.map(lambda h: extract_text(h))

    return _udf


def class_text_udf(css_class: str):
    """Pandas UDF: text of the first element carrying ``css_class``."""

    @pandas_udf("string")
    def _udf(html: pd.Series) -> pd.Series:
        return html.map(lambda h: extract_text(h, css_class))

    return _udf


#: A message asks for the same headers many times, which the standard policy parses anew each time.
_MAIL_POLICY = policy.default.clone(header_factory=lru_cache(maxsize=256)(policy.default.header_factory))


def parse_mail(raw) -> list[tuple]:
    """(sender, subject, filename, content_type, size) for each attachment of a MIME message."""
    if raw is None:
        return []
    data = raw if isinstance(raw, (bytes, bytearray)) else str(raw).encode("utf-8")
    msg = BytesParser(policy=_MAIL_POLICY).parsebytes(data)
    out = []
    for part in msg.iter_attachments() if msg.is_multipart() else []:
        payload = part.get_payload(decode=True) or b""
        out.append((str(msg.get("From", "")), str(msg.get("Subject", "")), part.get_filename(), part.get_content_type(), len(payload)))
    return out
