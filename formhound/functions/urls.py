"""URL expressions: anchors in HTML, resolution against a base, normalisation, host and path.

Spark has no ``urljoin`` and ``parse_url`` rejects addresses with spaces, so
addresses are split with one regular expression and resolved with ordinary
string and array functions. All of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme ":" ["//" authority] path ["?" query] ["#" fragment]
_URL = r"^([A-Za-z][A-Za-z0-9+.\-]*):(//([^/?#]*))?([^?#]*)(\?[^#]*)?(#.*)?$"
_HAS_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
# Read left to right, whichever opens first: a comment, a script or an anchor with its whole attributes.
# A quote opens a value only right after "="; elsewhere, as in title=it's, it is an ordinary character.
_ANCHORS = (r"""(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)|"""
            r"""<a(?=[\s/])((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_ATTRIBUTE = r"""[^\s=>/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+[\s/]*+"""
_HREF = rf"""(?i)^[\s/]*+(?:(?!href\s*=){_ATTRIBUTE})*+href\s*=\s*("[^"]*"|'[^']*')"""


def anchor_hrefs(html: Column) -> Column:
    """Quoted ``href`` values of every ``<a>`` tag, any case, outside comments and scripts.

    ``&amp;`` is read as ``&``; no other entity is decoded.
    """
    attributes = F.regexp_extract_all(html, F.lit(_ANCHORS), 1)
    quoted = F.filter(F.transform(attributes, lambda a: F.regexp_extract(a, _HREF, 1)), lambda q: q != "")
    return F.transform(quoted, lambda q: F.replace(F.substring(q, 2, F.length(q) - 2), F.lit("&amp;"), F.lit("&")))


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, _URL, group)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 dot-segment removal for a path that starts with ``/``."""
    segments = F.slice(F.split(path, "/", -1), 2, F.greatest(F.size(F.split(path, "/", -1)) - 1, F.lit(0)))
    empty = F.array().cast("array<string>")
    kept = F.aggregate(
        segments, empty,
        lambda acc, s: F.when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
                        .when(s == ".", acc)
                        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.try_element_at(segments, F.lit(-1))
    trailing = F.when(last.isin(".", "..") & (F.size(kept) > 0), F.lit("/")).otherwise(F.lit(""))
    return F.concat(F.lit("/"), F.array_join(kept, "/"), trailing)


def resolve(href: Column, base: Column) -> Column:
    """Resolve ``href`` against the absolute address ``base`` (RFC 3986 section 5.2)."""
    b_scheme, b_auth, b_path, b_query = _part(base, 1), _part(base, 3), _part(base, 4), _part(base, 5)
    origin = F.concat(b_scheme, F.lit("://"), b_auth)
    h_path = F.regexp_extract(href, r"^([^?#]*)", 1)
    h_rest = F.substring(href, F.length(h_path) + 1, F.length(href))
    base_dir = F.when(b_path == "", F.lit("/")).otherwise(F.regexp_extract(b_path, r"^(.*/)", 1))
    return (
        F.when(href.rlike(_HAS_SCHEME), href)
         .when(href.startswith("//"), F.concat(b_scheme, F.lit(":"), href))
         .when(href.startswith("/"), F.concat(origin, remove_dot_segments(h_path), h_rest))
         .when(href.startswith("?"), F.concat(origin, b_path, href))
         .when((href == "") | href.startswith("#"), F.concat(origin, b_path, b_query))
         .otherwise(F.concat(origin, remove_dot_segments(F.concat(base_dir, h_path)), h_rest))
    )


def normalize(url: Column, web_only: bool = True) -> Column:
    """Lower-case scheme and host, empty path as ``/``, fragment dropped, path and query as written.

    With ``web_only`` anything that is not an http(s) address with a host becomes NULL.
    """
    scheme = F.lower(_part(url, 1))
    auth = F.lower(_part(url, 3))
    path = _part(url, 4)
    out = F.concat(scheme, F.lit("://"), auth, F.when(path == "", F.lit("/")).otherwise(path), _part(url, 5))
    ok = url.rlike(_URL) & (_part(url, 2) != "") & (auth != "")
    if web_only:
        ok = ok & scheme.isin("http", "https")
    return F.when(ok, out)


def host(url: Column) -> Column:
    """Lower-case host of an absolute address, without user info or port."""
    return F.lower(F.regexp_extract(_part(url, 3), r"^(?:[^@]*@)?(\[[^\]]*\]|[^:]*)", 1))


def path(url: Column) -> Column:
    return _part(url, 4)


def is_pdf(url: Column) -> Column:
    """The address's path, before any query, ends in ``.pdf`` in any letter case."""
    return F.lower(path(url)).endswith(".pdf")


def contains_any(url: Column, words: Column) -> Column:
    """The lower-cased address contains one of ``words`` (already lower-case) as a substring."""
    low = F.lower(url)
    return F.exists(words, lambda w: F.instr(low, w) > 0)


def base_parts(base: Column) -> Column:
    """struct(scheme, auth, path, query) of an absolute address, parsed once per page."""
    return F.struct(_part(base, 1).alias("scheme"), _part(base, 3).alias("auth"), _part(base, 4).alias("path"),
                    _part(base, 5).alias("query"), (_part(base, 2) != "").alias("has_auth"))


def resolve_normalized(href: Column, base: Column, web_only: bool = True) -> Column:
    """``normalize(resolve(href, base_url))`` where ``base`` is ``base_parts(base_url)``.

    Builds the normalised address from known parts instead of re-parsing the
    resolved string, so a typical relative link costs three regular
    expression matches rather than a dozen.
    """
    absolute = href.rlike(_HAS_SCHEME)
    network = href.startswith("//")
    target = F.when(absolute, href).otherwise(F.concat(base["scheme"], F.lit(":"), href))
    parsed = absolute | network
    h_path = F.regexp_extract(href, r"^([^?#]*)", 1)
    h_query = F.regexp_extract(href, r"^[^?#]*(\?[^#]*)", 1)
    base_dir = F.when(base["path"] == "", F.lit("/")).otherwise(F.regexp_extract(base["path"], r"^(.*/)", 1))
    keeps_base_path = (href == "") | href.startswith("#") | href.startswith("?")

    scheme = F.lower(F.when(absolute, _part(target, 1)).otherwise(base["scheme"]))
    auth = F.lower(F.when(parsed, _part(target, 3)).otherwise(base["auth"]))
    path_ = (F.when(parsed, _part(target, 4))
              .when(keeps_base_path, base["path"])
              .when(href.startswith("/"), remove_dot_segments(h_path))
              .otherwise(remove_dot_segments(F.concat(base_dir, h_path))))
    query = (F.when(parsed, _part(target, 5))
              .when((href == "") | href.startswith("#"), base["query"])
              .otherwise(h_query))
    ok = F.when(parsed, target.rlike(_URL) & (_part(target, 2) != "")).otherwise(base["has_auth"]) & (auth != "")
    if web_only:
        ok = ok & scheme.isin("http", "https")
    out = F.concat(scheme, F.lit("://"), auth, F.when(path_ == "", F.lit("/")).otherwise(path_), query)
    return F.when(ok, out)
