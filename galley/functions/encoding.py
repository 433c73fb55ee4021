"""Repair of UTF-8 text whose bytes were read as single Windows-1252 characters (``Ã§`` for ``ç``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that Windows-1252 gives to the bytes 80 to 9F; five of these bytes have none.
BYTE_OF = {bytes([b]).decode("windows-1252"): b
           for b in range(0x80, 0xA0) if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)}


def _read_as(first: int, last: int) -> str:
    """Regex class of the characters that the bytes ``first`` to ``last`` were read as."""
    return f"[\\x{{{first:X}}}-\\x{{{last:X}}}{''.join(c for c, b in BYTE_OF.items() if first <= b <= last)}]"


_ANY = _read_as(0x80, 0xBF)
# The UTF-8 forms of U+00A0-U+017F, U+0391-U+03C9 and U+2010-U+22FF.
BROKEN_CHARACTER = "|".join((
    "\u00c2" + _read_as(0xA0, 0xBF), "[\u00c3-\u00c5]" + _ANY,
    "\u00ce" + _read_as(0x91, 0xBF), "\u00cf" + _read_as(0x80, 0x89),
    "\u00e2" + _read_as(0x80, 0x80) + _read_as(0x90, 0xBF), "\u00e2" + _read_as(0x81, 0x8B) + _ANY))
STRAY_BYTE = r"[\x{80}\x{82}-\x{8C}\x{8E}\x{91}-\x{9C}\x{9E}\x{9F}]"
NEEDS_REPAIR = f"{BROKEN_CHARACTER}|{STRAY_BYTE}"

_CHARACTERS, _BYTES = "".join(BYTE_OF), "".join(map(chr, BYTE_OF.values()))


def repairs(c: Column) -> Column:
    """The broken pieces of a text, in order."""
    return F.regexp_extract_all(c, F.lit(NEEDS_REPAIR), 0)


def repair(c: Column) -> Column:
    """The text with every broken piece replaced by the character it stood for."""
    def fixed(piece: Column) -> Column:
        as_bytes = F.encode(F.translate(piece, _CHARACTERS, _BYTES), "ISO-8859-1")
        return F.when(F.length(piece) == 1, F.translate(piece, _BYTES, _CHARACTERS)).otherwise(
            F.decode(as_bytes, "UTF-8"))

    return F.array_join(F.zip_with(F.split(c, NEEDS_REPAIR), repairs(c), lambda kept, piece: F.concat(
        kept, F.coalesce(fixed(piece), F.lit("")))), "")
