"""XML document to element-tree JSON, with the standard library's expat parser.

This module imports nothing from the package so that it can be shipped to
executors by value.  Tree shape, one JSON object per element:

* ``"@"``: the tag; ``"@name"``: the value of each attribute;
* ``"$"``: the text when the element has no child element ('' if empty,
  entities and CDATA decoded, spaces kept); the child element itself when it
  has exactly one; otherwise an array of its child elements in document
  order with the non-blank text pieces between them.

Comments, processing instructions and the declaration are dropped.  A
document with a document type declaration is rejected before any entity
is read.

Each child of the root is written as JSON as soon as it ends, so a large
document never stands in memory as Python objects.  A document too large for
one value becomes several trees with the same root, each with the next of its
children.
"""

from __future__ import annotations

import json
import xml.parsers.expat
from itertools import groupby

#: Bytes of JSON for one tree, unless a single child has more. A variant holds 128 MiB.
TREE_BYTES = 100 << 20


class DoctypeRejected(Exception):
    pass


def _json(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":")).encode()


def _content(items):
    """The text of an element without children, its only child, or its children and the non-blank text among them."""
    children = [x for x in items if not isinstance(x, str)]
    if len(children) < 2:
        return children[0] if children else "".join(items)
    content = []
    for is_text, run in groupby(items, lambda x: isinstance(x, str)):
        if not is_text:
            content += run
        elif (text := "".join(run)).strip():
            content.append(text)
    return content


def _named(tag, attrs):
    return {"@": tag, **{"@" + name: value for name, value in attrs.items()}}


def _root_trees(tag, attrs, items, limit):
    """(children in earlier trees, JSON) of each tree of a root whose children are JSON already."""
    content = _content(items)
    parts, size, seen = [(0, [])], 0, 0
    for x in content if isinstance(content, list) else [content]:
        is_child = isinstance(x, bytes)
        piece = x if is_child else _json(x)
        if is_child and seen > parts[-1][0] and size + len(piece) > limit:
            parts.append((seen, []))
            size = 0
        parts[-1][1].append(piece)
        size += len(piece)
        seen += is_child
    head = _json(_named(tag, attrs))[:-1] + b',"$":'
    return [(first, (head + (part[0] if len(part) == 1 else b"[" + b",".join(part) + b"]") + b"}").decode()) for first, part in parts]


def parse_trees(body, limit=TREE_BYTES):
    """``(trees, None)`` for a qualifying document, else ``(None, reason)``.

    Each tree is a pair: how many children of the root earlier trees hold, and the JSON.
    """
    if body is None:
        return None, "missing body"
    stack, trees = [["", {}, []]], []

    def start(tag, attrs):
        stack.append([tag, attrs, []])

    def end(tag):
        t, attrs, items = stack.pop()
        if len(stack) == 1:
            trees.extend(_root_trees(t, attrs, items, limit))
        else:
            element = {**_named(t, attrs), "$": _content(items)}
            stack[-1][2].append(_json(element) if len(stack) == 2 else element)

    def chars(data):
        if len(stack) > 1:
            stack[-1][2].append(data)

    def doctype(*_):
        raise DoctypeRejected()

    p = xml.parsers.expat.ParserCreate()
    p.buffer_text = True
    p.SetParamEntityParsing(xml.parsers.expat.XML_PARAM_ENTITY_PARSING_NEVER)
    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    p.StartDoctypeDeclHandler = doctype
    try:
        p.Parse(body, True)
    except DoctypeRejected:
        return None, "document type declaration"
    except xml.parsers.expat.ExpatError as e:
        return None, "not well-formed: " + xml.parsers.expat.ErrorString(e.code)
    return trees, None
