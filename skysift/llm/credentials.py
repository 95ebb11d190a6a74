"""Secrets in texts: strong patterns, and weak parts that only count next to their complement.

Strong spans (an assignment to a secret's name, an access key, a long hex run) always count.
A login name, an opaque token or an endpoint is everyday text on its own; it is reported only
when parts with other roles stand near it in the same scope, as in a config block that
holds a host, a user and a key.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysift.llm.arrow import map_slices

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "login", "opaque", "endpoint")
ROLES = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identifier", "login": "identifier",
         "endpoint": "endpoint"}

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LOGIN = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.I | re.A)
OPAQUE = re.compile(r"(?<![\w+/=-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])"
                    r"(?:(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{20,}+|[A-Za-z0-9+/]{40,}+)={0,2}(?![\w+/-])", re.A)
ACCESS_SECRET = 40  # characters of the secret that belongs to an access key
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]{4,}", re.I | re.A)
SCOPE_BREAK = re.compile(r"\n[ \t]*\n")


@dataclass(frozen=True)
class Span:
    kind: str
    start: int
    end: int


def strong_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each strong kind; offsets count code points."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [Span("hex", *m.span()) for m in HEX.finditer(text)]


def linked_weak_spans(text: str, strong: list[Span], reach: int) -> list[Span]:
    """Weak parts with a complementary part within ``reach`` characters of the same scope.

    An interval join over sorted starts: each weak part looks up the nearest parts of the
    other roles before and behind it.
    """
    weak = [Span("endpoint", *m.span()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    weak += [Span("login", *m.span()) for m in LOGIN.finditer(text)]
    if strong or weak:
        urls = [(s.start, s.end) for s in weak if s.kind == "endpoint"]
        for m in OPAQUE.finditer(text):
            i = bisect_left(urls, (m.start() + 1,)) - 1
            if i < 0 or urls[i][1] <= m.start() or len(m[0].rstrip("=")) == ACCESS_SECRET:  # other parts of an address are its path
                weak.append(Span("opaque", *m.span()))
    if not weak or len(weak) + len(strong) < 2:
        return []
    breaks = [m.start() for m in SCOPE_BREAK.finditer(text)]
    by_role: dict[str, list[tuple[int, int]]] = {}
    for s in strong + weak:
        by_role.setdefault(ROLES[s.kind], []).append((s.start, s.end))
    for spans in by_role.values():
        spans.sort()

    def near(s: Span, spans: list[tuple[int, int]]) -> bool:
        i = bisect_left(spans, (s.start, s.end))
        for start, end in spans[max(0, i - 1):i + 1]:
            gap = max(start - s.end, s.start - end)
            if gap <= reach and bisect_left(breaks, min(start, s.start)) == bisect_left(breaks, max(start, s.start)):
                return True
        return False

    return [s for s in weak if any(near(s, spans) for role, spans in by_role.items() if role != ROLES[s.kind])]


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 400) -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, an array of (kind, start, end).

    Spans are sorted by start, then by kind in the order of ``KINDS``.  NULL and empty texts
    have no spans; repeated rows are reported each; other columns are ignored.  Texts are
    scanned whole, in place: a document never leaves its task.
    """

    def scan(ids, texts):
        out = []
        for i, text in zip(ids, texts, strict=True):
            strong = strong_spans(text or "")
            spans = strong + linked_weak_spans(text or "", strong, reach)
            spans.sort(key=lambda s: (s.start, KINDS.index(s.kind)))
            out.append((i, [{"kind": s.kind, "start": s.start, "end": s.end} for s in spans]))
        return out

    kind = docs.schema[id_col].dataType.simpleString()
    return map_slices(docs.select(id_col, text_col), scan,
                      f"`{id_col}` {kind}, spans array<struct<kind:string,start:int,end:int>>")


def span_list(spans: str = "spans", kinds: tuple[str, ...] = KINDS) -> Column:
    """``kind:start:end`` of the spans of some kinds, comma-joined in their order."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
