"""Plain-Python model of like-line validation and pair counting, for tests."""

from __future__ import annotations

import json
from collections import Counter


class _Dup(ValueError):
    pass


def _pairs_hook(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def reason(doc: str | None):
    if doc is None or doc.strip(" ") == "":
        return "syntax", None
    try:
        json.loads(doc, parse_constant=_no_constants)
    except ValueError:
        return "syntax", None
    try:
        v = json.loads(doc, object_pairs_hook=_pairs_hook, parse_constant=_no_constants)
    except _Dup:
        return "duplicate_key", None
    if not isinstance(v, dict):
        return "not_object", None
    likes = v.get("likes")
    if not isinstance(likes, list):
        return "no_likes", None
    if not all(isinstance(x, dict) and isinstance(x.get("blog"), str) for x in likes):
        return "bad_element", None
    return None, [x["blog"] for x in likes]


def valid(rows):
    """(line_id, blogs) for valid rows of (line_id, doc)."""
    out = []
    for line_id, doc in rows:
        r, blogs = reason(doc)
        if r is None:
            out.append((line_id, blogs))
    return out


def pair_counts(recs, larger_first=False):
    c = Counter()
    for _, blogs in recs:
        names = sorted(set(blogs))
        for i in range(len(names)):
            for j in range(i + 1, len(names)):
                c[(names[j], names[i]) if larger_first else (names[i], names[j])] += 1
    return c


def pairs_as_written(recs):
    c = Counter()
    for _, b in recs:
        keys = set()
        for i in range(len(b)):
            for j in range(i + 1, len(b)):
                if b[i] == b[j]:
                    continue
                keys.add((b[j], b[i]) if b[i] > b[j] else (b[i], b[i]))
        c.update(keys)
    return c
