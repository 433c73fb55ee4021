"""Column expressions for chapters, public identifiers and publication order keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galley.functions.text import NBSP

# Approval labels and the chapter each one is published in.
CHAPTER_LABELS = {
    "Aprovado para Apresentação Oral": "Oral",
    "Aprovado para Pôster Impresso": "Pôster",
}

# Chapters in publication order.
CHAPTER_ORDER = ("Oral", "Pôster")

# Titles used in documents for records that have no chapter or no topic.
UNCLASSIFIED_CHAPTER = "Sem classificação"
UNCLASSIFIED_TOPIC = "Sem tema"

# Public identifier prefixes: talks without a panel, and posters.
TALK_PREFIX = "TL"
POSTER_PREFIX = "PO"


def recode_chapter(modality: Column, mapping: dict[str, str] | None = None) -> Column:
    """Chapter of an approval label by exact, byte-for-byte match; anything else is NULL."""
    mapping = CHAPTER_LABELS if mapping is None else mapping
    expr = None
    for label, chapter in mapping.items():
        expr = (F.when(modality == F.lit(label), F.lit(chapter)) if expr is None
                else expr.when(modality == F.lit(label), F.lit(chapter)))
    return expr if expr is not None else F.lit(None).cast("string")


def chapter_rank(chapter: Column, order=CHAPTER_ORDER) -> Column:
    """Position of a chapter in publication order; unknown and NULL chapters come last."""
    expr = F.when(chapter.isNull(), F.lit(len(order)))
    for i, name in enumerate(order):
        expr = expr.when(chapter == F.lit(name), F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def pad_left(c: Column, width: int) -> Column:
    """Left-pad with ``0`` to ``width`` characters without ever truncating a longer value."""
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def poster_pub_id(panel: Column) -> Column:
    return F.concat(F.lit(POSTER_PREFIX + NBSP), pad_left(panel, 4))


def talk_pub_id(rank: Column) -> Column:
    return F.concat(F.lit(TALK_PREFIX + NBSP), pad_left(rank.cast("string"), 2))


def anchor_key(pub_id: Column) -> Column:
    """Link target of a record: its public identifier without the no-break space."""
    return F.replace(pub_id, F.lit(NBSP), F.lit(""))


def pub_id_keys(pub_id: Column) -> list[Column]:
    """Sort keys for public identifiers: prefix, then the leading number of the rest compared
    as a number of any length (missing counts as 0), then the identifier text."""
    prefix = F.substring_index(pub_id, NBSP, 1)
    rest = F.substring(pub_id, F.length(prefix) + 2, 1 << 30)
    digits = F.regexp_extract(rest, "^0*([0-9]*)", 1)
    return [prefix, F.length(digits), digits, pub_id]


def pub_id_order(pub_id: Column) -> list[Column]:
    """Ascending order of public identifiers, missing ones last."""
    return [key.asc_nulls_last() for key in pub_id_keys(pub_id)]


def pt_order(c: Column) -> list[Column]:
    """Portuguese collation with ties broken by code points, NULL last."""
    return [F.collate(c, "pt").asc_nulls_last(), c.asc_nulls_last()]
