"""XML elements of any layout as JSON text."""

from __future__ import annotations

import json
import re
from xml.parsers import expat

import pandas as pd
from pyspark.sql import functions as F, types as T

#: Text that JSON writes the same way as a number; integers must also fit 64 bits.
_INTEGER = re.compile(r"0|-?[1-9][0-9]*")
_FRACTION = re.compile(r"-?(?:0|[1-9][0-9]*)\.[0-9]*[1-9]")
_BLANKS = " \t\r\n"


def _quoted(text: str) -> str:
    return json.dumps(text, ensure_ascii=False)


def _typed(text: str) -> str:
    """``text`` as a JSON literal or number if it is written like one, else as a string."""
    if text.lower() in ("true", "false", "null"):
        return text.lower()
    if _FRACTION.fullmatch(text) or (len(text) <= 20 and _INTEGER.fullmatch(text) and -(2**63) <= int(text) < 2**63):
        return text
    return _quoted(text)


def _value(parts: dict[str, list[str]]) -> str:
    """The JSON text of an element from the JSON texts under each of its keys."""
    values = {key: found[0] if len(found) == 1 else f"[{','.join(found)}]" for key, found in parts.items()}
    if not values:
        return '""'
    if list(values) == ["content"]:
        return values["content"]
    return "{" + ",".join(f"{_quoted(key)}:{value}" for key, value in values.items()) + "}"


def element_to_json(xml: str | None) -> str | None:
    """One XML element as a JSON object whose only key is the element's name; None if it is not well-formed.

    Attributes and child elements become keys, and text goes under ``content``,
    trimmed, or as it is in CDATA. Several values of a key make an array. An element
    with nothing but ``content`` is that value, an empty one is empty text.
    """
    if xml is None:
        return None
    open_elements: list[dict[str, list[str]]] = [{}]
    text: list[str] = []

    def end_text(verbatim: bool = False) -> None:
        found = "".join(text)
        text.clear()
        found = found if verbatim else found.strip(_BLANKS)
        if found:
            open_elements[-1].setdefault("content", []).append(_quoted(found) if verbatim else _typed(found))

    def start(name: str, attributes: dict[str, str]) -> None:
        end_text()
        open_elements.append({key: [_typed(value)] for key, value in attributes.items()})

    def end(name: str) -> None:
        end_text()
        value = _value(open_elements.pop())
        open_elements[-1].setdefault(name, []).append(value)

    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text.append
    parser.StartCdataSectionHandler, parser.EndCdataSectionHandler = end_text, lambda: end_text(verbatim=True)
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return None
    (name, (value,)), = open_elements[0].items()
    return f"{{{_quoted(name)}:{value}}}"


@F.pandas_udf(T.StringType())
def _xml_to_json(xml: pd.Series) -> pd.Series:
    return xml.map(element_to_json)


#: Column expression of :func:`element_to_json`. Filters on its result stay behind it, so each element is parsed once.
xml_to_json = _xml_to_json.asNondeterministic()
