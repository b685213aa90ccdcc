"""Spans found in documents: code-point positions, their text form, digests and redaction."""

from __future__ import annotations

import hashlib

import numpy as np

from velotrips.llm.text_arrays import TextSlice

Span = tuple[str, int, int]  # kind, start, end (exclusive)


def code_points_before(texts: TextSlice) -> np.ndarray:
    """How many code points begin before each byte of a slice."""
    total = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=total[1:])
    return total


def span_text(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span by start, then by the order of ``kinds``, comma-joined."""
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def span_digest(spans: list[Span], kinds: tuple[str, ...]) -> str:
    return hashlib.sha256(span_text([s for s in spans if s[0] in kinds], kinds).encode()).hexdigest()


def redacted(text: str, spans: list[Span], mask: str) -> str:
    """``text`` with every span, overlapping ones merged, replaced by ``mask``."""
    out, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])
