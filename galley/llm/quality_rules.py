"""Quality rules for running text, in Spark's own functions only.

A text passes if it is long enough, doesn't repeat itself, and its mix of characters and common words is close
to that of some known language, measured by Jensen-Shannon divergence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The twelve commonest words of each language, most frequent first.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on",
    "es": "de la que el en y los se las del un por",
    "fr": "de la le et les des en un du une que pour",
    "de": "der die und in den von zu das mit sich des auf",
}
#: Share of the commonest word; by Zipf's law the k-th has a k-th of it.
FIRST_WORD_SHARE = 0.055
#: Usual shares of small letters, capitals, digits, white space, punctuation and other characters in prose.
CHARACTER_SHARES = {"small": 0.79, "capital": 0.02, "digit": 0.005, "space": 0.16, "punctuation": 0.0245, "other": 0.0005}

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8  # a power of two
#: Largest divergence (in bits) of characters; of common words, which short texts hold too few of to judge.
#: A text without any common word diverges by 0.091, so a limit from there on would let every mix of words pass.
MAX_CHARACTER_DIVERGENCE = 0.1
MAX_WORD_DIVERGENCE, MIN_WORDS_FOR_HISTOGRAM = 0.06, 50

_BLANK = r"[\x20\x09-\x0D]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _divergence(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon divergence in bits between an array of shares and a reference."""
    half = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0) / 2
    parts = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: half(p, q) + half(q, p))
    return F.aggregate(parts, F.lit(0.0), lambda total, part: total + part)


def _neighbours(values: Column, pair) -> Column:
    """``pair(x, next)`` for each element; the last one's next is null."""
    return _let(values, lambda v: F.zip_with(v, F.slice(v, 2, F.greatest(F.size(v), F.lit(1))), pair))


def _pairs_apart(distance: int):
    """A function that hashes each element together with the one ``distance`` places on."""
    return lambda v: F.zip_with(F.slice(v, F.lit(1), F.size(v) - distance), F.slice(v, F.lit(distance + 1), F.size(v)),
                                lambda a, b: F.xxhash64(a, b))


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window of REPEAT_WINDOW words that occurs again in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows, width = hashes, 1
    while width < REPEAT_WINDOW:  # two neighbouring windows make one of twice the width
        windows, width = _let(windows, _pairs_apart(width)), 2 * width

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        again = F.flatten(_neighbours(placed, lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
        steps = _neighbours(F.sort_array(F.array_distinct(again)), lambda a, b: F.least(F.coalesce(b - a, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda n, step: n + step)

    counted = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(words) >= REPEAT_WINDOW, counted).otherwise(F.lit(0).cast("long"))


def judge_texts(docs: DataFrame) -> DataFrame:
    """Measure every text and say whether it is worth keeping.

    Takes ``doc_id`` and ``text`` (null counts as empty) and returns one row per row: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``character_divergence``,
    ``word_divergence`` (null where the text is too short to judge), ``base_failed`` (too few words or too much
    repetition) and ``kept``. Empty texts fail. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    # Small letters are four fifths of a text; without them the other classes are quick to count.
    split = docs.select(
        "doc_id", F.length(text).alias("n_chars"), F.regexp_replace(F.regexp_replace(text, "[a-z]+", ""), r"\p{Ll}+", "").alias("rest"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        # Single blanks first: splitting at one character needs no regular expression.
        F.regexp_replace(F.trim(F.regexp_replace(text, r"[\x09-\x0D]", " ")), " {2,}", " ").alias("line"))
    split = split.select("*", F.when(F.col("line") == "", F.array().cast("array<string>")).otherwise(F.split("line", " ")).alias("words"))
    every_word = sorted({form for words in COMMON_WORDS.values() for w in words.split() for form in (w, w.capitalize(), w.upper())})
    left = lambda pattern: F.length("rest") - F.length(F.regexp_replace("rest", pattern, ""))
    measured = split.select(
        "doc_id", "n_chars", F.size("words").cast("long").alias("n_words"),
        left(_BLANK).alias("blanks"), left(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        (F.col("n_chars") - F.length("rest")).alias("small"), left(r"\p{Lu}").alias("capital"), left(r"\p{Nd}").alias("digit"),
        left(r"\s").alias("space"), left(r"[.,;:'\"!?()-]").alias("punctuation"),
        F.transform(F.filter("words", lambda w: w.isin(every_word)), F.lower).alias("common"))

    other = F.greatest(F.col("n_chars") - sum((F.col(c) for c in CHARACTER_SHARES if c != "other"), F.lit(0)), F.lit(0))
    characters = F.array(*[(F.col(c) if c != "other" else other) / F.col("n_chars") for c in CHARACTER_SHARES])
    by_language = []
    for words in map(str.split, COMMON_WORDS.values()):
        count = _let(F.struct("common", F.col("n_words").alias("n")), lambda text: F.transform(
            F.array(*map(F.lit, words)), lambda w: (F.size(text["common"]) - F.size(F.array_remove(text["common"], w))) / text["n"]))
        whole = _let(count, lambda c: F.concat(c, F.array(F.aggregate(c, F.lit(1.0), lambda rest, share: rest - share))))
        reference = [FIRST_WORD_SHARE / k for k in range(1, len(words) + 1)]
        by_language.append(_divergence(whole, [*reference, 1 - sum(reference)]))
    judged = measured.select(
        "doc_id", "n_words", (F.col("n_chars") - F.col("blanks")).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines", "n_repeat_words",
        F.when(F.col("n_words") >= MIN_WORDS, _divergence(characters, list(CHARACTER_SHARES.values()))).alias("character_divergence"),
        F.when(F.col("n_words") >= MIN_WORDS_FOR_HISTOGRAM, F.least(*by_language)).alias("word_divergence"),
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("character_divergence", F.lit(0.0)) <= MAX_CHARACTER_DIVERGENCE)
                             & (F.coalesce("word_divergence", F.lit(0.0)) <= MAX_WORD_DIVERGENCE))
