"""Column expressions for Portuguese personal and institution names.

All three name forms are built from ``split`` / ``transform`` / ``array_join`` so they run in the
JVM, one row at a time, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from galley.functions.text import ASCII_SPACE, NBSP, bind

# Particles written in lower case inside a standardised name.
LOWER_PARTICLES = ("DE", "DA", "DO", "DOS", "DAS", "E")

# Particles that contribute no initial to a citation name.
NO_INITIAL_PARTICLES = ("DE", "DA", "DOS", "DAS")


def title_case(token: Column) -> Column:
    """Upper-case every letter or digit that follows a character that is neither, lower-case
    the rest (``ana-clara`` gives ``Ana-Clara``, ``d'ávila`` gives ``D'Ávila``)."""
    pieces = F.split(token, r"(?<=[^\p{L}\p{N}])")
    return F.when(token.rlike(r"(?s)[^\p{L}\p{N}]."), F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")).otherwise(
        F.initcap(token))


def standardize_name(name: Column) -> Column:
    """Standardised capitalisation of a name.

    The name is split on runs of ASCII white space, ``.``, ``,`` and ``;``. For each token the
    first rule that fits wins: in a name that has some lower case, an all-capitals token (an
    acronym) is kept; ``de da do dos das e`` go to lower case; anything else is title-cased.
    Tokens are joined with single spaces.
    """
    def rule(t: Column, mixed: Column) -> Column:
        return bind(F.upper(t), lambda capitals: F.when(mixed & (t == capitals), t)
                    .when(capitals.isin(*LOWER_PARTICLES), F.lower(t))
                    .otherwise(title_case(t)))

    def standardized(name: Column) -> Column:
        tokens = F.split(name, f"[{ASCII_SPACE}.,;]+")
        return bind(name != F.upper(name), lambda mixed: F.array_join(F.transform(tokens, lambda t: rule(t, mixed)), " "))

    return bind(name, standardized)


def index_name(full_name: Column) -> Column:
    """Author-index key: the last word in capitals, a comma and a no-break space, then the
    standardised given names (``João da Silva`` gives ``SILVA, João da``)."""
    def key(tokens: Column) -> Column:
        given = F.array_join(F.slice(tokens, F.lit(1), F.size(tokens) - 1), " ")
        return F.concat(F.upper(F.element_at(tokens, -1)), F.lit("," + NBSP), standardize_name(given))

    return bind(F.split(full_name, f"[{ASCII_SPACE}]+"), key)


def uses_short_name(full_name: Column, short_name: Column) -> Column:
    """A supplied short name counts when it is not empty and is not a copy of the full name."""
    def norm(c: Column) -> Column:
        return F.upper(F.btrim(c, F.lit(" ")))
    return (short_name.isNotNull() & (short_name != F.lit(""))
            & (norm(short_name) != norm(full_name)))


def citation_parts(full_name: Column, short_name: Column) -> tuple[Column, Column]:
    """Return ``(surname, initials)`` of the citation form.

    From a short name (``SURNAME, A.B``): the first token is the surname and the other tokens,
    joined without ``.``, ``,``, ``;`` or spaces, are the initials. From the full name: the last
    token is the surname; the initials are the first letters of the other tokens, skipping
    particles; a name with no initials left gets ``?``. Tokens split at each white-space, ``+``,
    ``,`` or ``;`` character.
    """
    use_short = uses_short_name(full_name, short_name)
    short_tokens, full_tokens = (F.split(c, f"[{ASCII_SPACE}+,;]") for c in (short_name, full_name))

    def short_initials(tokens: Column) -> Column:
        others = F.slice(tokens, F.lit(2), F.greatest(F.size(tokens) - 1, F.lit(0)))
        return F.regexp_replace(F.array_join(others, ""), "[.,; ]+", "")

    def full_initials(tokens: Column) -> Column:
        others = F.slice(tokens, F.lit(1), F.size(tokens) - 1)
        kept = F.filter(F.transform(others, lambda t: F.btrim(t, F.lit(". ,;"))),
                        lambda t: ~F.upper(t).isin(*NO_INITIAL_PARTICLES))
        return bind(kept, lambda kept: F.when(F.size(kept) == 0, F.lit("?")).otherwise(
            F.array_join(F.transform(kept, lambda t: F.upper(F.substring(t, 1, 1))), "")))

    surname = F.when(use_short, F.element_at(short_tokens, 1)).otherwise(F.element_at(full_tokens, -1))
    initials = F.when(use_short, bind(short_tokens, short_initials)).otherwise(bind(full_tokens, full_initials))
    return surname, initials


def citation_name(full_name: Column, short_name: Column) -> Column:
    """``Surname`` + no-break space + initials, with the surname standardised."""
    surname, initials = citation_parts(full_name, short_name)
    return F.concat(standardize_name(surname), F.lit(NBSP), initials)
