"""Plain-Python versions of the queries' rules, used to check the Spark jobs."""

from __future__ import annotations

import math
import re
import unicodedata


def search_tokens(value):
    """Maximal runs of Unicode letters, numbers and _ in the lower-cased value."""
    if not value:
        return []
    out = []
    cur = []
    for ch in value.lower():
        cat = unicodedata.category(ch)
        if cat.startswith("L") or cat.startswith("N") or ch == "_":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def prefixes(token):
    return [token[:k] for k in range(3, min(len(token), 20) + 1)]


def score(text, lexicon):
    tokens = [t for t in re.findall(r"[a-z]+", (text or "").lower()) if len(t) > 1]
    hits = []
    for i, t in enumerate(tokens):
        cur = lexicon.get(t)
        if cur is None:
            continue
        nxt = lexicon.get(tokens[i + 1]) if i + 1 < len(tokens) else None
        if cur["is_modifier"] and nxt is not None:
            continue
        prv = lexicon.get(tokens[i - 1]) if i >= 1 else None
        has_mod = prv is not None and prv["is_modifier"]
        start = i - 1 if has_mod else i
        negated = start >= 1 and tokens[start - 1] in ("no", "not", "never")
        k = prv["intensity"] if has_mod else 1.0
        if negated:
            k = 1.0 / k
        p = max(-1.0, min(1.0, cur["polarity"] * k))
        if negated:
            p *= -0.5
        s = max(0.0, min(1.0, cur["subjectivity"] * k))
        hits.append((p, s))
    if not hits:
        return 0.0, 0.0
    return sum(h[0] for h in hits) / len(hits), sum(h[1] for h in hits) / len(hits)


def haversine_km(lat1, lon1, lat2, lon2, r=6371.0088):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp = p2 - p1
    dl = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(a)))


def located(lat, lon):
    return lat is not None and lon is not None and -90 <= lat <= 90 and -180 <= lon <= 180
