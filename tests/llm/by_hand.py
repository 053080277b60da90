"""Plain Python versions of the corpus operators, for a few small rows at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

SPACE_WORD = re.compile("[^\x20\x09-\x0d]+")
TEXT_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def quality(text: str | None) -> tuple:
    text = text or ""
    words = SPACE_WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if SPACE_WORD.search(x)]
    n, r = len(words), len(repeated)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), r, n < 20 or 100 * r > 30 * n


def simhash(text: str | None) -> int:
    words = SPACE_WORD.findall(ascii_lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes: list, linked) -> dict:
    """Smallest node that each node reaches, where ``linked`` says whether two nodes touch."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if low[b] < low[a] and linked(a, b):
                    low[a], changed = low[b], True
    return low


def contamination(text: str | None, items: list[tuple[object, str | None]]) -> tuple:
    words = TEXT_WORD.findall(ascii_lower(text or ""))
    hit, found = set(), set()
    for item, passage in items:
        other = TEXT_WORD.findall(ascii_lower(passage or ""))
        size = min(10, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


FORMS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"),
    "card": re.compile("[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile("\\+[0-9][\x20().0-9-]+[0-9]"),
}


def _valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return max(map(int, found.split("."))) <= 255
    if kind == "card":
        doubled = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and doubled % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def personal_spans(text: str | None) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the forms find, in order."""
    found = [(m.start(), n, m.end()) for n, (k, form) in enumerate(FORMS.items()) for m in form.finditer(text or "") if _valid(k, m[0])]
    return sorted(found)


RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def ruled_url(url: str | None) -> tuple:
    """``host, path, rule, action`` of a URL by the longest rule that fits it."""
    if not url or "://" not in url:
        return "", "", None, None
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.DOTALL).groups()
    host = ascii_lower(host)
    fitting = [(h + p, a) for a, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *max(fitting, key=lambda r: len(r[0]), default=(None, None))


def without_repeats(texts: dict, length: int = 400) -> dict:
    """``n_bytes, n_removed, n_spans, kept`` of each text when all repeated strings of ``length`` bytes go."""
    data = {k: (t or "").encode() for k, t in texts.items()}
    starts = Counter(hash(b[i : i + length]) for b in data.values() for i in range(len(b) - length + 1))
    out = {}
    for k, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if starts[hash(b[i : i + length])] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[k] = len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)
    return out
