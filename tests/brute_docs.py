"""Plain-Python model of the document jobs, for tests."""

from __future__ import annotations

import json
import math
import re

INT = re.compile(r"^[+-]?[0-9]+$")
LANGS = {"en", "hu", "de", "es"}
I64 = (-(2 ** 63), 2 ** 63 - 1)


class Dup(ValueError):
    pass


def _hook(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Dup()
    return dict(pairs)


def _const(name):
    raise ValueError(name)


def check(body):
    """(reason, value): reason None when accepted."""
    if body is None or body.strip(" ") == "":
        return "empty", None
    try:
        json.loads(body, parse_constant=_const)
    except ValueError:
        return "syntax", None
    try:
        v = json.loads(body, object_pairs_hook=_hook, parse_constant=_const)
    except Dup:
        return "duplicate_key", None
    if not isinstance(v, dict):
        return "not_object", None
    return None, v


def is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def in64(x):
    return I64[0] <= x <= I64[1]


def notes(x):
    if is_int(x):
        return x if in64(x) else 0
    if isinstance(x, float):
        if math.isinf(x) or math.isnan(x):
            return 0
        t = int(x)
        return t if in64(t) else 0
    if isinstance(x, str) and INT.match(x.strip(" ")):
        t = int(x.strip(" "))
        return t if in64(t) else 0
    return 0


def shred(doc_id, v):
    pid = v.get("post_id")
    if not isinstance(pid, str):
        return None
    s = lambda k: v.get(k) if isinstance(v.get(k), str) else None
    a = v.get("author")
    obj = isinstance(a, dict)
    aid = a.get("id") if obj else None
    lang = v.get("lang")
    tags = v.get("tags")
    return (doc_id, pid, s("blog"), s("title"), s("published"), notes(v.get("notes")),
            lang if isinstance(lang, str) and lang in LANGS else None,
            v.get("reblog") if isinstance(v.get("reblog"), bool) else None,
            a.get("name") if obj and isinstance(a.get("name"), str) else None,
            aid if is_int(aid) and in64(aid) else None,
            len(tags) if isinstance(tags, list) else None)


def json_type(x, raw_is_int=None):
    if isinstance(x, dict):
        return "object"
    if isinstance(x, list):
        return "array"
    if isinstance(x, str):
        return "string"
    if isinstance(x, bool):
        return "boolean"
    if x is None:
        return "null"
    return "integer" if is_int(x) else "number"


def canon(x):
    """Hashable canonical form: key order ignored, numbers by value."""
    if isinstance(x, dict):
        return ("o", tuple(sorted((k, canon(v)) for k, v in x.items())))
    if isinstance(x, list):
        return ("a", tuple(canon(v) for v in x))
    if isinstance(x, bool):
        return ("b", x)
    if isinstance(x, (int, float)):
        return ("n", float(x) if not is_int(x) or abs(x) > 2 ** 53 else x)
    return ("s", x) if isinstance(x, str) else ("z", None)


def csv_fields(line, n=6):
    """Split one CSV line: quotes group, `""` is a quote, blanks outside quotes trimmed."""
    out, cur, quoted, inq, i = [], [], False, False, 0
    while i < len(line):
        ch = line[i]
        if inq:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    inq = False
            else:
                cur.append(ch)
        elif ch == '"':
            inq, quoted = True, True
            cur = [c for c in cur if c != " "] if "".join(cur).strip(" ") == "" else cur
        elif ch == ",":
            out.append((("".join(cur)) if quoted else "".join(cur).strip(" "), quoted))
            cur, quoted = [], False
        else:
            cur.append(ch)
        i += 1
    out.append((("".join(cur)) if quoted else "".join(cur).strip(" "), quoted))
    vals = [(v if (q or v != "") else None) for v, q in out][:n]
    return vals + [None] * (n - len(vals))
