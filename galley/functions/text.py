"""Column expressions for text cleaning and markup.

Everything here returns a ``Column`` built from Spark built-ins, so it runs inside whole-stage
code generation (or, for the lambda functions, in the JVM) and never in Python.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NBSP = "\u00a0"

# ASCII white space as a regex class body: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = r" \t\n\x0B\f\r"

# Code points reported as stray control characters: C0 controls other than tab, line feed and
# carriage return, DEL, and the C1 block.
STRAY_CONTROL_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]"

# Marker that shows an abstract has already been highlighted.
HIGHLIGHT_MARKER = '<span class="destaque">'

# Heading phrases that are highlighted when a colon follows them (case-sensitive).
HEADING_PHRASES = (
    "Apresentação", "Apresentação de caso", "BACKGROUND", "Case", "Case Presentation",
    "Case Report", "Caso", "Discussão", "Discussion", "Introdução", "Introduction", "Methods",
    "Métodos", "Objective", "Presentation", "Relato de caso", "Relatório", "Report",
)

# Letters without a canonical decomposition that still fold to a plain base letter.
_STROKE_LETTERS = {"Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d", "Ł": "L",
                   "ł": "l", "Ħ": "H", "ħ": "h", "Ŧ": "T", "ŧ": "t", "Ŀ": "L", "ŀ": "l"}


def _accent_table() -> tuple[str, str]:
    """Map every Latin-1 and Latin Extended-A letter (U+00C0..U+017F) to its base letter.

    The rule is Unicode canonical decomposition: a letter whose decomposition starts with an
    ASCII letter maps to that letter. Letters with a stroke have no decomposition and are listed
    in ``_STROKE_LETTERS``.
    """
    src, dst = [], []
    for cp in range(0xC0, 0x180):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
        elif ch in _STROKE_LETTERS:
            src.append(ch)
            dst.append(_STROKE_LETTERS[ch])
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it.

    Inside lambda functions, Spark computes an expression anew at each place where it stands.
    """
    return F.transform(F.array(value), use)[0]


def unaccent(c: Column) -> Column:
    """Replace accented Latin letters by their base letter."""
    return F.translate(c, ACCENTED, UNACCENTED)


def fold(c: Column) -> Column:
    """Case- and accent-insensitive comparison key: upper case, then accents removed."""
    return unaccent(F.upper(c))


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only (tabs and no-break spaces stay)."""
    return F.trim(c)


def collapse_space(c: Column) -> Column:
    """Runs of ASCII white space and no-break spaces become one space; ends are trimmed."""
    return strip_spaces(F.regexp_replace(c, r"[ \t\n\x0B\f\r\u00A0]+", " "))


def escape_text(c: Column) -> Column:
    """Escape a plain-text value for XML content: every ``&``, ``<`` and ``>``."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def escape_attribute(c: Column) -> Column:
    """Escape a value for a double-quoted XML attribute."""
    return F.replace(escape_text(c), F.lit('"'), F.lit("&quot;"))


def unescape(c: Column) -> Column:
    """The plain text of a value escaped by :func:`escape_text` or :func:`escape_attribute`."""
    for entity, character in (("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        c = F.replace(c, F.lit(entity), F.lit(character))
    return c


def escape_markup(c: Column) -> Column:
    """Escape markup characters without double-escaping ``&amp;``, ``&lt;`` and ``&gt;``.

    Each ``&`` that does not start one of those three entities becomes ``&amp;``; then every
    ``<`` and ``>`` is escaped. Applying it twice gives the same text as applying it once.
    """
    amp = F.regexp_replace(c, "&(?!(?:amp|lt|gt);)", "&amp;")
    return F.replace(F.replace(amp, F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def heading_pattern(phrases=HEADING_PHRASES) -> str:
    """Regex matching any phrase followed by a colon, longest phrase first.

    The phrases are only tried where the next character can begin a match, which few can.
    """
    for p in phrases:
        if not all(ch.isalnum() or ch == " " for ch in p):
            raise ValueError(f"heading phrase must be letters and spaces: {p!r}")
    ordered = sorted(set(phrases), key=lambda p: (-len(p), p))
    initials = "".join(sorted({p[:1] for p in ordered}))
    return f"(?=[{initials}:])(" + "|".join(ordered) + "):"


def highlight_headings(c: Column, phrases=HEADING_PHRASES) -> Column:
    """Wrap heading phrases followed by ``:`` in a highlight span, leaving the colon outside.

    Matching is case-sensitive and has no word boundary. Text that already holds a highlight
    span is returned unchanged, which makes the operation idempotent.
    """
    marked = F.regexp_replace(c, heading_pattern(phrases), HIGHLIGHT_MARKER + "$1</span>:")
    return F.when(c.contains(HIGHLIGHT_MARKER), c).otherwise(marked)


# Code points that XML 1.0 does not allow anywhere in a document, escaped or not: C0 controls
# other than tab, line feed and carriage return, and the two non-characters U+FFFE and U+FFFF.
XML_FORBIDDEN_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def xml_safe(c: Column) -> Column:
    """Replace every code point that XML 1.0 forbids with a space, so a document always parses."""
    return F.regexp_replace(c, XML_FORBIDDEN_PATTERN, " ")


def stray_control_count(c: Column) -> Column:
    return F.regexp_count(c, F.lit(STRAY_CONTROL_PATTERN)).cast("int")


def replace_stray_controls(c: Column) -> Column:
    return F.regexp_replace(c, STRAY_CONTROL_PATTERN, " ")


_WRAPPER = "galleywrap"


def is_well_formed_content(c: Column) -> Column:
    """True when the value, placed inside one element, parses as XML 1.0 content.

    Uses Spark's XML reader: a value that fails to parse lands in the corrupt-record field.
    Values that would close the wrapper element early are rejected up front. NULL is well formed.
    """
    wrapped = F.concat(F.lit(f"<{_WRAPPER}>"), c, F.lit(f"</{_WRAPPER}>"))
    parsed = F.from_xml(wrapped, f"_corrupt_record string",
                        {"rowTag": _WRAPPER, "mode": "PERMISSIVE",
                         "columnNameOfCorruptRecord": "_corrupt_record"})
    ok = parsed.getField("_corrupt_record").isNull() & ~c.contains(f"</{_WRAPPER}")
    return F.when(c.isNull(), F.lit(True)).otherwise(ok)


def slug(c: Column) -> Column:
    """Anchor slug: runs of characters other than letters, digits and ``_`` become ``_``,
    accents are removed and the result is lower case (``Pôster`` gives ``poster``)."""
    return F.lower(unaccent(F.regexp_replace(c, r"[^\p{L}\p{N}_]+", "_")))


def hash_key(c: Column, length: int = 16) -> Column:
    """The first ``length`` hex digits of the MD5 of the UTF-8 bytes of the value."""
    return F.substring(F.md5(c), 1, length)


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form. Spark has no built-in normaliser, so this runs on Arrow batches."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
