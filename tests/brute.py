"""Plain-Python versions of the link rules, used to check the Spark expressions.

Extraction uses the standard library's tolerant ``html.parser`` (attribute
decoding limited to the five basic entities); a URL's
rule is the first one whose pattern it matches.
"""

from __future__ import annotations

import html.parser
import re

_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def _decode(value: str) -> str:
    for entity, char in _ENTITIES:
        value = value.replace(entity, char)
    return value


class _LinkParser(html.parser.HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.anchors: list[str] = []
        self.images: list[str] = []

    def _take(self, tag, attrs):
        want = {"a": "href", "img": "src"}.get(tag)
        if want is None:
            return
        for name, value in attrs:
            if name == want:
                (self.anchors if tag == "a" else self.images).append("" if value is None else value)
                return

    handle_starttag = _take
    handle_startendtag = _take


def extract_links(body: str) -> list[tuple[str, str]]:
    """(tag, raw_url) pairs: anchors in order, then images."""
    original = html.parser.unescape
    html.parser.unescape = _decode
    try:
        p = _LinkParser()
        p.feed(body)
        p.close()
    finally:
        html.parser.unescape = original
    return [("a", u) for u in p.anchors] + [("img", u) for u in p.images]


LMS = "https://bblearn.example.edu/"

# The rules in the order they are tried, each as what the whole normalised URL has to match.
RULES = {
    "webmail_redirect": r".*mail\.example\.edu/owa/redir\.aspx.*",
    "blank": r"about:blank",
    "managed": r"(?=.*xid)(?=.*bbcswebdav).*",
    "external": r"(?!.*bblearn)https?://.*",
    "editor_image": r".*/images/ci/.*",
    "internal": r"(?!.*(/institution/|/execute/viewdocumentation\?|/wvms-bb-bblearn|/bb-collaborate-bblearn|/vtbe-tinymce/tiny_mce"
    r"|webapps/login|webapps/portal|bbgs-nbc-content-integration-bblearn|bb-selfpeer-bblearn))"
    r".*(courses|webapps|bbcswebdav|webct|vista).*",
    "relative": r"(?!https?://|www|javascript:|mailto:|#|data:image/)(?!.*(webapps|\.com|\.net|\.edu|\.org)).*",
    "other": r".*",
}


def normalize(raw: str | None) -> str | None:
    words = (raw or "").replace("%20", " ").strip()
    return words.replace(" ", "%20").replace("@X@EmbeddedFile.requestUrlStub@X@", LMS).lower() or None


def rule_of(url: str | None) -> str:
    return "dropped" if url is None else next(r for r, pattern in RULES.items() if re.fullmatch(pattern, url, re.DOTALL))


def is_bad(rule: str) -> bool:
    return rule in ("webmail_redirect", "internal", "relative")


def first_bad(body: str) -> str | None:
    return next((url for _, raw in extract_links(body) if is_bad(rule_of(url := normalize(raw)))), None)
