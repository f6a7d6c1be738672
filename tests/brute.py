"""Plain-Python versions of the scoring maths, used only to check the Spark jobs."""

from __future__ import annotations

import math
import re
import struct
from urllib.parse import urljoin, urlsplit


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit, returned as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data)
    full = n - n % 4
    for i in range(0, full, 4):
        k = struct.unpack_from("<I", data, i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[full:]
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(term: str, width: int = 10000) -> int:
    return murmur3_32(term.encode("utf-8")) % width


def tokens(text: str) -> list[str]:
    return [t for t in re.split(r"[^A-Za-z0-9_]+", text.lower()) if t]


def counts(text: str, stop: set[str], width: int = 10000) -> dict[int, float]:
    out: dict[int, float] = {}
    for t in tokens(text):
        if t not in stop:
            b = bucket(t, width)
            out[b] = out.get(b, 0.0) + 1.0
    return out


def score(text: str, stop: set[str], intercept: float, coef: list[float], idf: list[float]) -> float:
    z = intercept
    for b, c in counts(text, stop, len(coef)).items():
        z += coef[b] * (c * idf[b])
    return 1.0 / (1.0 + math.exp(-z))


# ---- links and crawl ----------------------------------------------------------------

DEFAULT_SKIP = ["department", "spec", "council", "please", "311", "phone", "press", "release", "news"]
_ANCHOR = re.compile(r"""(?i)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|'[^']*')""")


def normalize(url: str, web_only: bool = True):
    s = urlsplit(url)
    if not s.scheme or not s.netloc or (web_only and s.scheme.lower() not in ("http", "https")):
        return None
    query = ("?" + s.query) if "?" in url.split("#", 1)[0] else ""
    return f"{s.scheme.lower()}://{s.netloc.lower()}{s.path or '/'}{query}"


def page_links(html: str, base: str) -> list[str]:
    visible = re.sub(r"(?s)<!--.*?(-->|$)", "", html)
    visible = re.sub(r"(?is)<script\b.*?(</script\s*>|$)", "", visible)
    out = []
    for m in _ANCHOR.finditer(visible):
        href = m.group(1)[1:-1].replace("&amp;", "&")
        u = normalize(urljoin(base, href))
        if u is not None and u not in out:
            out.append(u)
    return out


def host(url: str) -> str:
    return urlsplit(url).hostname or ""


def is_pdf(url: str) -> bool:
    return urlsplit(url).path.lower().endswith(".pdf")


def crawl(sites, pages, use_budget=True):
    """Plain breadth-first crawl. sites: dicts; pages: (page_id, site_id, url, fetched_at, status, html)."""
    latest = {}
    for pid, _sid, url, ts, status, html in pages:
        if status == 200 and html is not None:
            a = normalize(url, web_only=False)
            if a is not None and (a not in latest or (ts, pid) > latest[a][0]):
                latest[a] = ((ts, pid), url, html)
    links = {a: page_links(h, u) for a, (_, u, h) in latest.items()}
    out = {}
    for s in sites:
        words = s["skip_words"] if s["skip_words"] is not None else DEFAULT_SKIP
        words = [w.strip(" ").lower() for w in words if w is not None and w.strip(" ")]
        seed = normalize(s["seed_url"], web_only=False)
        depth = {}
        if seed in latest:
            depth[seed] = 0
            frontier = [seed]
            d = 0
            while frontier:
                nxt = []
                for page in frontier:
                    for u in links[page]:
                        if is_pdf(u) or host(u) != s["host"].lower() or any(w in u.lower() for w in words):
                            continue
                        if u in latest and u not in depth:
                            depth[u] = d + 1
                            nxt.append(u)
                frontier = nxt
                d += 1
        reached = sorted(depth.items(), key=lambda kv: (kv[1], kv[0]))
        if use_budget and s["page_budget"] is not None:
            reached = reached[: s["page_budget"]]
        out[s["site_id"]] = (dict(reached), words)
    return out, links, latest


def formdoc_pages(content: bytes | None) -> tuple[list[str], int]:
    """Decode one file; raises ``ValueError`` when it is not a valid stored document."""
    if not content:
        raise ValueError("empty file")
    text = content.decode("utf-8")
    first, sep1, remainder = text.partition("\n")
    second, _, rest = remainder.partition("\n")
    if first != "FORMDOC1" or not sep1 or not second.startswith("fields="):
        raise ValueError("not a stored document")
    digits = second[len("fields="):]
    if not digits.isascii() or not digits.isdigit():
        raise ValueError("bad field count")
    return rest.split("\f"), int(digits) if int(digits) < 2**31 else None
