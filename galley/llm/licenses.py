"""Licence notices and licence expressions in documents.

An Aho-Corasick automaton finds identifier tags and notice phrases in one pass over each text. The expression after a
tag, such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``, goes through a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Notice phrases, as lower-case words with single spaces, and the licence that each one names.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MORE_PHRASES = {
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the mit": "mit",
    "licensed under cc by": "cc-by",
    "licensed under cc0": "cc0",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "reserved",
}
#: Words of the tags that an expression follows.
TAGS = ("spdx license identifier", "license expression")

#: How much each licence asks of those who share the text: 0 nothing or attribution, 1 the same terms for changed
#: files, 2 the same terms for all that includes it, 3 permission.
DUTIES = {"mit": 0, "apache": 0, "bsd": 0, "isc": 0, "cc0": 0, "cc-by": 0, "public-domain": 0, "unlicense": 0, "zlib": 0,
          "mpl": 1, "epl": 1, "lgpl": 1, "cc-by-sa": 2, "gpl": 2, "agpl": 2, "cc-by-nc": 3, "cc-by-nd": 3, "reserved": 3}

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, duty int, expressions array<string>")

# Letters, digits and everything beyond ASCII make words; A-Z become a-z and all other bytes blanks.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def licence_of(identifier: str) -> str | None:
    """The licence that an identifier such as ``gpl-2.0-only`` or ``bsd-3-clause`` belongs to."""
    fits = [name for name in DUTIES if identifier == name or identifier.startswith((name + "-", name + "+"))]
    return max(fits, key=len, default=None)


def evaluate(expression: str) -> tuple[set[str], int] | None:
    """Licences of an expression and what it asks for (see ``DUTIES``); None if it isn't a complete expression.

    With ``or`` the user may choose, so the lighter duty counts; with ``and`` the heavier one. An exception after
    ``with`` lightens a duty to include the same terms to one for changed files.
    """
    values: list[tuple[set[str], int]] = []
    pending: list[str] = []

    def reduce() -> bool:
        operator = pending.pop()
        if operator == "(" or len(values) < 2:
            return False
        (right, heavy), (left, duty) = values.pop(), values.pop()
        values.append((left, min(duty, 1) if duty == 2 else duty) if operator == "with"
                      else (left | right, min(duty, heavy) if operator == "or" else max(duty, heavy)))
        return True

    operand_next = True
    for token in _TOKEN.findall(expression):
        if token == "(" or token not in _PRECEDENCE and token != ")":
            if not operand_next:
                break  # prose after the expression
            if token == "(":
                pending.append(token)
                continue
            name = licence_of(token)
            if name is None and not (pending and pending[-1] == "with"):
                return None
            values.append(({name} if name else set(), DUTIES.get(name, 0)))
            operand_next = False
        elif operand_next:
            return None
        elif token == ")":
            while pending and pending[-1] != "(":
                if not reduce():
                    return None
            if not pending:
                break
            pending.pop()
        else:
            while pending and pending[-1] != "(" and _PRECEDENCE[pending[-1]] >= _PRECEDENCE[token]:
                if not reduce():
                    return None
            pending.append(token)
            operand_next = True
    while pending:
        if not reduce():
            return None
    return values[0] if len(values) == 1 and not operand_next else None


def _automaton() -> ahocorasick.Automaton:
    found: dict[str, tuple] = {}
    for kind, phrases in (("base", PHRASES), ("more", MORE_PHRASES), ("tag", dict.fromkeys(TAGS))):
        for phrase, label in phrases.items():
            found[f" {phrase} "] = (kind, label, len(phrase) + 1)
    machine = ahocorasick.Automaton()
    for phrase, value in found.items():
        machine.add_word(phrase, value)
    machine.make_automaton()
    return machine


def _expression_after(text: bytes, end: int) -> str:
    """The rest of the line after the tag whose last character is at ``end``."""
    line = re.compile(rb"[^\r\n]*").match(text, end)[0]
    return line.lstrip(b" \t:=\"'").lower().decode("utf-8", "ignore")


def scan_text(machine: ahocorasick.Automaton, text: str | None) -> tuple:
    """The columns of ``SCHEMA`` after ``doc_id`` for one text; null counts as empty."""
    raw = (text or "").encode()
    same_places = raw.translate(_WORD_BYTES)
    words = same_places.split()
    joined = (b" " + b" ".join(words) + b" ").decode("utf-8", "surrogateescape")
    base, labels, starts, tags = set(), set(), [], []
    at, n_before = 0, 0
    for end, (kind, label, length) in machine.iter(joined):
        if kind == "tag":
            tags.append(end)
            continue
        labels.add(label)
        if kind == "base":
            begin = end - length
            if begin >= at:
                n_before += joined.count(" ", at, begin)
            else:
                n_before -= joined.count(" ", begin, at)
            at = begin
            base.add(label)
            starts.append(n_before)
    expressions, duties = [], []
    if tags:
        ends = [m.end() for m in re.finditer(rb"[^ ]+", same_places)]
        for end in tags:
            expression = _expression_after(raw, ends[joined.count(" ", 0, end) - 1])
            if value := evaluate(expression):
                labels |= value[0]
                duties.append(value[1])
                expressions.append(expression.strip())
    # An expression states the terms; notices alone are weaker evidence, more of them stronger.
    score = 1.0 if duties else 1 - 0.5 ** len(labels)
    duty = max(duties or [DUTIES[name] for name in labels], default=None)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), score, duty, expressions)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each document names, for ``docs`` with ``doc_id`` and ``text``.

    ``n_base`` counts the places of ``PHRASES``, between the words ``first_word`` and ``last_word``. ``labels`` adds the
    licences of further notices and expressions, ``duty`` what the strictest of them asks for, and ``score`` says how sure
    it is that the text is under a licence. Every row gives one row, in place and without a shuffle; a null or
    empty text names no licence.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _automaton()
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.int32(), pa.list_(pa.string())]
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        for batch in batches:
            found = [scan_text(machine, text.as_py()) for text in batch.column("text")]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)
