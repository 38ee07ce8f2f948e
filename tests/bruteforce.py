"""Plain-Python statements of the dump repair rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import re

I32 = (-(2**31), 2**31 - 1)
I64 = (-(2**63), 2**63 - 1)
STRING_FIELDS = ("title", "doc_type", "page_start", "page_end", "publisher", "issue", "volume", "doi")
COLUMNS = ("id", "title", "year", "n_citation", "doc_type", "page_start", "page_end", "publisher",
           "issue", "volume", "doi", "references", "authors")
_INT_TEXT = re.compile(r"[+-]?[0-9]+")


class Reject(Exception):
    pass


def _no_constants(name):
    raise Reject(name)


def _int(value, bounds, lenient):
    if value is None:
        return None
    if type(value) is int:
        pass
    elif lenient and type(value) is str and _INT_TEXT.fullmatch(value):
        value = int(value)
    elif lenient and type(value) is float and value.is_integer():
        value = int(value)
    else:
        raise Reject("int")
    if not bounds[0] <= value <= bounds[1]:
        raise Reject("range")
    return value


def _str(value):
    if value is None or type(value) is str:
        return value
    raise Reject("str")


def record(text: str, lenient: bool = False) -> tuple:
    """The article tuple of one repaired line, or raise ``Reject``."""
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except ValueError as exc:
        raise Reject("syntax") from exc
    if type(obj) is not dict:
        raise Reject("not an object")
    refs = obj.get("references")
    if refs is not None:
        if type(refs) is not list:
            raise Reject("references")
        refs = tuple(_int(r, I64, False) for r in refs)
    authors = obj.get("authors")
    if authors is not None:
        if type(authors) is not list:
            raise Reject("authors")
        entries = []
        for a in authors:
            if a is None:
                entries.append(None)
                continue
            if type(a) is not dict:
                raise Reject("entry")
            entries.append((_int(a.get("id"), I64, lenient), _str(a.get("org")), _str(a.get("name"))))
        authors = tuple(entries)
    values = {
        "id": _int(obj.get("id"), I64, lenient),
        "year": _int(obj.get("year"), I32, lenient),
        "n_citation": _int(obj.get("n_citation"), I32, lenient),
        "references": refs,
        "authors": authors,
    }
    for f in STRING_FIELDS:
        values[f] = _str(obj.get(f))
    return tuple(values[c] for c in COLUMNS)


def classify(value: str, lenient: bool = False, mask: bool = False):
    """``(kind, article tuple or None)`` for one raw dump line."""
    if mask:
        value = "".join(ch if ord(ch) <= 0x7F else "?" for ch in value)
    text = value[:-1] if value.endswith("\r") else value
    if text in ("[", "]"):
        return "frame", None
    if text.strip(" \t\n\x0b\x0c\r") == "":
        return "blank", None
    try:
        return "accepted", record(text.lstrip(","), lenient)
    except Reject:
        return "rejected", None


def zero_fill(row: tuple) -> tuple:
    values = dict(zip(COLUMNS, row))
    for f in ("id", "year", "n_citation"):
        if values[f] is None:
            values[f] = 0
    if values["authors"] is not None:
        values["authors"] = tuple(
            None if a is None else ((0 if a[0] is None else a[0]),) + tuple(a[1:])
            for a in values["authors"]
        )
    return tuple(values[c] for c in COLUMNS)


def top_authors(records) -> set:
    """``{(id, name, org, n)}`` of the authors tied for most mentions in article tuples."""
    counts, pairs = {}, {}
    for row in records:
        for a in row[12] or ():
            if a is None or a[0] is None:
                continue
            aid, org, name = a
            counts[aid] = counts.get(aid, 0) + 1
            key = ((name is not None, name or ""), (org is not None, org or ""))
            if aid not in pairs or key < pairs[aid][0]:
                pairs[aid] = (key, name, org)
    if not counts:
        return set()
    top = max(counts.values())
    return {(i, pairs[i][1], pairs[i][2], n) for i, n in counts.items() if n == top}
