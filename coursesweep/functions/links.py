"""Link extraction, normalisation and verdicts over HTML bodies, as Column expressions.

Everything here is built from Spark's native regex and higher-order functions,
so a body is parsed inside the JVM scan stage; no Python runs per row.

Extraction follows a tolerant reading of HTML:

* comments, ``<script>`` and ``<style>`` elements and tags are found in document
  order, so links inside the former are ignored (an unterminated one runs to the end)
  and an attribute value may contain ``<!--``;
* an ``a`` element is ``<a`` followed by white space, ``/`` or ``>``, in any case;
  a quoted attribute value may contain ``>``;
* attributes are read left to right, so ``href=`` inside another attribute's
  quoted value is never taken; the first ``href`` (``src`` for ``img``) wins;
* values may be double-quoted, single-quoted or unquoted, and the entities
  ``&lt; &gt; &quot; &#39; &amp;`` are decoded in one pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursesweep.config import LinkRules

# What a tag holds up to its ">". A quote only opens a value right after "=".
_INSIDE = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""

# Comments, scripts, styles and tags in document order, so that none is seen inside another.
_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<script(?=[\s/>]).*?(?:</script\s*>|\z)"
    r"|<style(?=[\s/>]).*?(?:</style\s*>|\z)"
    rf"|<[a-z]{_INSIDE}"
)

# One attribute: name, then optionally "=" and a value in any of the three quotings.
_ATTR = r"""(?<=[\s"'/])([^\s>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?"""


def markup(body: Column) -> Column:
    """Array of the body's tags in document order, with comments, scripts and styles as one element each."""
    return F.regexp_extract_all(body, F.lit(_MARKUP), 0)


def decode_entities(value: Column) -> Column:
    """Decode the five basic HTML entities; ``&amp;`` last so nothing decodes twice."""
    out = value
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value made once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _unquote(value: Column) -> Column:
    quoted = value.startswith('"') | value.startswith("'")
    return F.when(quoted, value.substr(F.lit(2), F.length(value) - 2)).otherwise(value)


def link_array(body: Column) -> Column:
    """Array of ``struct(tag, raw_url)``: anchors' ``href`` in order, then images' ``src``.

    Elements without the attribute are skipped; empty values are kept. Each step is a pass of its own
    over what the one before has made, so no expression is evaluated more than once for a tag.
    """
    own = F.filter(markup(body), lambda t: t.rlike(r"(?i)\A<(?:a|img)[\s/>]"))
    attributes = F.transform(own, lambda t: F.struct(
        F.when(t.rlike(r"(?i)\A<a[\s/>]"), "a").otherwise("img").alias("tag"),
        F.transform(F.regexp_extract_all(t, F.lit(_ATTR), 1), lambda n: F.lower(n)).alias("names"),
        F.regexp_extract_all(t, F.lit(_ATTR), 2).alias("values"),
    ))
    wanted = lambda x: F.array_position(x["names"], F.when(x["tag"] == "a", "href").otherwise("src"))
    found = F.transform(attributes, lambda x: F.struct(x["tag"].alias("tag"), F.get(x["values"], (wanted(x) - 1).cast("int")).alias("value")))
    links = F.transform(
        F.filter(found, lambda x: x["value"].isNotNull()),
        lambda x: F.struct(x["tag"].alias("tag"), decode_entities(_unquote(x["value"])).alias("raw_url")),
    )
    return once(links, lambda every: F.concat(F.filter(every, lambda x: x["tag"] == "a"), F.filter(every, lambda x: x["tag"] == "img")))


def _cut(text: Column, pattern: str) -> Column:
    """The text cut around each match of the pattern: elements 1, 3, 5 ... (from 0) are the matches, and joined it is whole again."""
    # A text can't contain its own digest.
    mark = F.concat(F.lit("\x00"), F.sha2(text, 256), F.lit("\x00"))
    return F.split(F.regexp_replace(text, F.lit(pattern), F.concat(mark, F.lit("$0"), mark)), mark, -1)


def _with_value(tag: Column, attribute: Column, value: Column) -> Column:
    """A tag whose attribute has another value, in the same quotes or none. All else stays as it is. Null without a value."""
    names = F.transform(F.regexp_extract_all(tag, F.lit(_ATTR), 1), lambda n: F.lower(n))
    old = F.get(F.regexp_extract_all(tag, F.lit(_ATTR), 2), (F.array_position(names, attribute) - 1).cast("int"))
    quote = F.regexp_extract(old, "\\A[\"']", 0)
    own = 2 * F.array_position(names, attribute) - 1
    replaced = lambda part: F.concat(part.substr(F.lit(1), F.length(part) - F.length(old)), quote, value, quote)
    changed = F.array_join(F.transform(_cut(tag, _ATTR), lambda part, i: F.when(i == own, replaced(part)).otherwise(part)), "")
    return F.when(value.isNotNull(), changed)


def with_links(body: Column, new: Column) -> Column:
    """The body with other targets for some of its links: ``new`` maps positions in ``link_array`` to them.

    All else stays character for character, the same address in comments, scripts and plain text too.
    """

    def attribute(part: Column, i: Column) -> Column:
        """What holds the part's link: ``href``, ``src``, or null if the part isn't a tag with a link."""
        names = F.transform(F.regexp_extract_all(part, F.lit(_ATTR), 1), lambda n: F.lower(n))
        wanted = F.when(part.rlike(r"(?i)\A<a[\s/>]"), "href").when(part.rlike(r"(?i)\A<img[\s/>]"), "src")
        return F.when((i % 2 == 1) & wanted.isNotNull() & F.array_contains(names, wanted), wanted)

    def order(parts: Column) -> Column:
        """The numbers of the parts that have a link, in the order of ``link_array``."""
        anchors, images = (F.filter(parts, chosen) for chosen in (lambda x: x["attribute"] == "href", lambda x: x["attribute"] == "src"))
        return F.transform(F.concat(anchors, images), lambda x: x["i"])

    def rebuilt(parts: Column) -> Column:
        def part_with_value(places: Column) -> Column:
            value = lambda x: F.try_element_at(new, (F.array_position(places, x["i"]) - 1).cast("int"))
            valued = F.transform(parts, lambda x: F.struct(x["part"].alias("part"), x["attribute"].alias("attribute"), value(x).alias("value")))
            return F.transform(valued, lambda x: F.coalesce(_with_value(x["part"], x["attribute"], x["value"]), x["part"]))

        return F.array_join(once(order(parts), part_with_value), "")

    named = F.transform(_cut(body, _MARKUP), lambda part, i: F.struct(part.alias("part"), attribute(part, i).alias("attribute"), i.alias("i")))
    return once(named, rebuilt)


_EDGE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def normalize_url(raw: Column, rules: LinkRules) -> Column:
    """Canonical form of a raw link, or null when the link is blank.

    ``%20`` becomes a space, Unicode white space is stripped at both ends, inner
    spaces become ``%20``, the LMS placeholder becomes the LMS base URL, and the
    result is lower-cased.
    """
    spaced = F.replace(raw, F.lit("%20"), F.lit(" "))
    trimmed = F.regexp_replace(spaced, _EDGE_SPACE, "")
    url = F.replace(trimmed, F.lit(" "), F.lit("%20"))
    url = F.lower(F.replace(url, F.lit(rules.url_stub), F.lit(rules.lms_base_url)))
    return once(url, lambda u: F.when(u != "", u))


def _any_contains(url: Column, needles: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for needle in needles:
        out = out | url.contains(needle)
    return out


def _any_startswith(url: Column, prefixes: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for prefix in prefixes:
        out = out | url.startswith(prefix)
    return out


BAD_RULES = ("webmail_redirect", "internal", "relative")


def link_rule(url: Column, rules: LinkRules) -> Column:
    """Name of the first rule that matches a normalised URL (``dropped`` for null)."""
    absolute = url.startswith("http://") | url.startswith("https://")
    return (
        F.when(url.isNull(), "dropped")
        .when(url.contains(rules.webmail_redirect), "webmail_redirect")
        .when(url == "about:blank", "blank")
        .when(url.contains("xid") & url.contains("bbcswebdav"), "managed")
        .when(absolute & ~url.contains(rules.lms_host_word), "external")
        .when(url.contains(rules.editor_image_marker), "editor_image")
        .when(_any_contains(url, rules.lms_markers) & ~_any_contains(url, rules.lms_exemptions), "internal")
        .when(~_any_startswith(url, rules.safe_prefixes) & ~_any_contains(url, rules.safe_substrings), "relative")
        .otherwise("other")
    )


def is_bad_rule(rule: Column) -> Column:
    return rule.isin(*BAD_RULES)


def judged_links(links: Column, rules: LinkRules) -> Column:
    """The elements of ``link_array`` with their normalised ``url`` and the ``rule`` that applies to it.

    The URL is made once for each link. As a column of its own it would be made again for each
    of the rule's many tests, wherever the planner moves a filter on the rule.
    """
    with_url = F.transform(links, lambda k: F.struct(k["tag"].alias("tag"), k["raw_url"].alias("raw_url"), normalize_url(k["raw_url"], rules).alias("url")))
    return F.transform(with_url, lambda k: F.struct(k["tag"], k["raw_url"], k["url"], link_rule(k["url"], rules).alias("rule")))


def url_host(url: Column) -> Column:
    """Host of an absolute http(s) URL: after ``://`` up to ``/ ? # :`` or the end."""
    return F.when(
        url.startswith("http://") | url.startswith("https://"),
        F.regexp_extract(url, r"\Ahttps?://([^/?#:]*)", 1),
    )


def managed_store_id(url: Column) -> Column:
    """Store file id of a managed link: the first digit run after ``xid-``."""
    digits = F.regexp_extract(url, r"xid-([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def percent_decoded(text: Column) -> Column:
    """``%`` and two hex digits read as a byte of UTF-8, once. ``+`` and any other ``%`` stay as they are."""
    literal = F.regexp_replace(F.replace(text, F.lit("+"), F.lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(literal)


def store_path(raw: Column) -> Column:
    """The content-store path a raw link names after ``bbcswebdav`` (any case), without query and fragment, decoded.

    Null for links that don't lead into the store.
    """
    path = F.regexp_extract(raw, r"(?i)bbcswebdav([^?#]*)", 1)
    path = F.regexp_replace(path, r"\p{IsWhite_Space}+\z", "")
    return F.when(leads_to_store(raw), percent_decoded(path))


def leads_to_store(raw: Column) -> Column:
    """Whether a raw link names the content store, in any case."""
    return F.lower(raw).contains("bbcswebdav")


def managed_link(file_id: Column, rules: LinkRules) -> Column:
    """The link by which content refers to a stored file wherever it is moved."""
    return F.concat(F.lit(f"{rules.url_stub}bbcswebdav/xid-"), file_id, F.lit("_1"))


def first_bad_link(body: Column, rules: LinkRules) -> Column:
    """The first bad normalised link of a body (anchors, then images), or null.

    The per-row form of the hard-link rule, for jobs that keep one finding per
    item rather than exploding every link.
    """
    urls = F.transform(link_array(body), lambda link: normalize_url(link["raw_url"], rules))
    bad = F.filter(urls, lambda u: is_bad_rule(link_rule(u, rules)))
    return F.try_element_at(bad, F.lit(1))
