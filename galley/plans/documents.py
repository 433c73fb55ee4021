"""Proceedings documents as fragment tables.

A document is never held as one value: each is a table of ``(pos, fragment)`` rows, one line
each, with ``pos`` the 1-based place in the document. Fragments are built by column
expressions; ordering is a range-partitioned sort (see ``galley.operators.ordering``), so even a
topic holding a third of all records is spread across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galley.functions import ids, text
from galley.operators import aggregates as agg
from galley.operators import contributors as contrib
from galley.operators import prepare as prep
from galley.operators.ordering import global_row_number
from galley.session import checkpoint_root
from galley.sources.storage import read_document
from galley.sources.tables import SUBMISSION_COLUMNS

UNCLASSIFIED_CHAPTER = ids.UNCLASSIFIED_CHAPTER
UNCLASSIFIED_TOPIC = ids.UNCLASSIFIED_TOPIC


def shown_chapter(c: Column) -> Column:
    return F.coalesce(c, F.lit(UNCLASSIFIED_CHAPTER))


def shown_topic(c: Column) -> Column:
    return F.coalesce(c, F.lit(UNCLASSIFIED_TOPIC))


def topic_key(chapter: Column, topic: Column) -> Column:
    """Anchor key of a topic section: 16 hex digits of the MD5 of ``chapter|topic``."""
    return text.hash_key(F.concat(chapter, F.lit("|"), topic))


def record_order(pub_id: str = "pub_id", key: str = "record_id") -> list[Column]:
    return ids.pub_id_order(F.col(pub_id)) + [F.col(key).asc_nulls_last()]


def publication_keys(chapter: str = "chapter", topic: str = "topic") -> list[Column]:
    """Chapter in publication order, then topic in Portuguese order with NULL last."""
    return [ids.chapter_rank(F.col(chapter)).asc()] + ids.pt_order(F.col(topic))


def publication_order(prepared: DataFrame) -> DataFrame:
    """Each record's 1-based position in the published body."""
    base = prepared.select("record_id", "chapter", "topic", "pub_id")
    return global_row_number(base, publication_keys() + record_order()).select(
        "record_id", "chapter", "topic", "pub_id", "pos")


def build_anchors(prepared: DataFrame) -> DataFrame:
    """Link table of topic sections: key, target element and link element per chapter/topic."""
    pairs = (prepared.select("chapter", "topic")
             .where(F.col("chapter").isNotNull() & F.col("topic").isNotNull()).distinct())
    key = topic_key(F.col("chapter"), F.col("topic"))
    label = text.escape_text(F.col("topic"))
    return pairs.select(
        "chapter", "topic", key.alias("key"),
        F.concat(F.lit('<a name="'), key, F.lit('">'), label, F.lit("</a>")).alias("target"),
        F.concat(F.lit('<a href="#'), key, F.lit('">'), label, F.lit("</a>")).alias("link"))


def with_bylines(prepared: DataFrame) -> DataFrame:
    """Add contributors and bylines to prepared records; records without authors keep NULLs."""
    return contrib.with_bylines(with_contributors(prepared))


def with_contributors(prepared: DataFrame) -> DataFrame:
    """The records with their contributor array, parsed only if the table doesn't hold it yet."""
    return prepared if "contributors" in prepared.columns else contrib.with_contributors(prepared)


def attach_bylines(prepared: DataFrame) -> DataFrame:
    """Every prepared record with its byline (NULL lists when it has no contributors).

    The byline is derived from the record's own author list, so no join is needed and no record
    can be dropped or repeated.
    """
    return with_bylines(prepared).select("record_id", "pub_id", "names", "affiliations")


def _para(cls: str, content: Column) -> Column:
    """A paragraph with class ``cls``; self-closed when the content is NULL."""
    return F.when(content.isNull(), F.lit(f'<p class="{cls}"/>')).otherwise(
        F.concat(F.lit(f'<p class="{cls}">'), content, F.lit("</p>")))


# Record fields that a publication block shows, besides the abstract and the byline.
BLOCK_COLUMNS = ("record_id", "chapter", "topic", "pub_id", "title", "email", "presented_on", "room", "time_slot")

# Every field of an identified submission that its publication block depends on.
BLOCK_SOURCES = (*BLOCK_COLUMNS, "abstract", "authors", "responsible")


def _narrow(prepared: DataFrame, columns) -> DataFrame:
    """The named columns and those that the abstract's markup and the byline come from."""
    markup = ("abstract_xml",) if "abstract_xml" in prepared.columns else ("abstract",)
    people = ("contributors",) if "contributors" in prepared.columns else ("authors", "responsible")
    return prepared.select(*dict.fromkeys((*columns, *markup, *people)))


def record_block() -> Column:
    """The seven paragraphs of a record as one text. Its anchor is the public identifier without
    the no-break space."""
    pid = F.col("pub_id")
    anchor = F.concat(F.lit('<p class="abstractid-p"><a name="'), text.escape_attribute(ids.anchor_key(pid)),
                      F.lit('">'), text.escape_text(pid), F.lit("</a></p>"))
    event = F.concat(F.lit("Apresentação: "), F.concat_ws(
        ", ", F.date_format("presented_on", "dd/MM/yyyy"), text.escape_text(F.col("room")),
        text.escape_text(F.col("time_slot"))))
    return F.concat(
        anchor,
        _para("abstractid-p", text.escape_text(F.col("title"))),
        _para("contrib-group", F.array_join("names", "; ")),
        _para("aff-list", F.concat(F.lit(" "), F.array_join("affiliations", "; "))),
        _para("email", F.concat(F.lit("* E-mail: "), text.escape_text(F.col("email")))),
        _para("abstract", F.col("abstract_xml")),
        _para("event", event),
    )


def record_blocks(prepared: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each record rendered as its seven-paragraph publication block, with the ``keep`` columns."""
    return with_bylines(prep.with_markup(prepared)).select(
        "chapter", "topic", "pub_id", "record_id", record_block().alias("block"), *keep)


def _fixed_chapters(spark: SparkSession, order=ids.CHAPTER_ORDER) -> DataFrame:
    names = F.array(*[F.lit(c) for c in order])
    return spark.range(len(order)).select(F.col("id").cast("int").alias("__rank"),
                                          F.element_at(names, F.col("id").cast("int") + 1).alias("__ch"))


def table_of_contents(prepared: DataFrame) -> DataFrame:
    """Contents fragments: per chapter (Oral, Pôster, then unclassified records if any) a title,
    one numbered linked line per topic with its count, a subtotal; then the grand total.

    Only per-topic counts (one small row per chapter and topic) are handled after the first
    aggregation.
    """
    spark = prepared.sparkSession
    checkpoint_root(spark)
    counts = (prepared.groupBy("chapter", "topic").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("__rank", ids.chapter_rank(F.col("chapter")))
              .withColumn("__ch", shown_chapter(F.col("chapter"))))
    counts = counts.checkpoint(eager=True)
    w = Window.partitionBy("__rank").orderBy(*ids.pt_order(F.col("topic")))
    topics = counts.withColumn("__no", F.row_number().over(w))
    tp = shown_topic(F.col("topic"))
    link = F.concat(F.lit('<a href="#'), topic_key(F.col("__ch"), tp), F.lit('">'),
                    text.escape_text(tp), F.lit("</a>"))
    topic_lines = topics.select(
        "__rank", F.lit(1).alias("__part"), F.col("__no").alias("__seq"),
        F.concat(F.lit("<p>- Tema "), F.col("__no").cast("string"), F.lit(" - "), link, F.lit(" ... "),
                 F.col("n").cast("string"), F.lit(" resumos</p>")).alias("fragment"))
    present = counts.groupBy("__rank", "__ch").agg(F.sum("n").alias("__sub"))
    chapters = (_fixed_chapters(spark).join(present, ["__rank", "__ch"], "full_outer")
                .select("__rank", "__ch", F.coalesce("__sub", F.lit(0)).alias("__sub")))
    opens = chapters.select("__rank", F.lit(0).alias("__part"), F.lit(0).alias("__seq"),
                            F.concat(F.lit("<div><title>"), text.escape_text(F.col("__ch")),
                                     F.lit("</title>")).alias("fragment"))
    closes = chapters.select("__rank", F.lit(2).alias("__part"), F.lit(0).alias("__seq"),
                             F.concat(F.lit("<p>(Total na seção: "), F.col("__sub").cast("string"),
                                      F.lit(" resumos)</p></div>")).alias("fragment"))
    total = counts.agg(F.sum("n").alias("g")).select(
        F.lit(len(ids.CHAPTER_ORDER) + 1).alias("__rank"), F.lit(0).alias("__part"), F.lit(0).alias("__seq"),
        F.concat(F.lit("<p>Total geral "), F.coalesce(F.col("g"), F.lit(0)).cast("string"),
                 F.lit(" resumos</p>")).alias("fragment"))
    frags = topic_lines.unionByName(opens).unionByName(closes).unionByName(total)
    return global_row_number(frags, [F.col("__rank"), F.col("__part"), F.col("__seq")]).select(
        "pos", "fragment")


def author_index(prepared: DataFrame) -> DataFrame:
    """Author index fragments: per index key, in Portuguese order, links to the public
    identifiers of the author's works.

    Pairs ``(author, identifier)`` are de-duplicated on both columns first, so a prolific
    author's works are spread over many tasks until the final grouping of distinct links.
    """
    entries = (with_contributors(prepared)
               .select("pub_id", F.inline_outer("contributors"))
               .where(F.col("contrib_id").isNotNull())
               .select(contrib.names.index_name(F.col("full_name")).alias("index_name"), "pub_id")
               .distinct())
    pid = F.col("pub_id")
    prefix = F.substring_index(pid, text.NBSP, 1)
    digits = F.regexp_extract(F.substring(pid, F.length(prefix) + 2, 1 << 30), "^0*([0-9]*)", 1)
    link = F.concat(F.lit('<a href="#'), text.escape_attribute(ids.anchor_key(pid)), F.lit('">'),
                    text.escape_text(pid), F.lit("</a>"))
    grouped = entries.groupBy("index_name").agg(F.array_sort(F.collect_list(F.struct(
        prefix.alias("a"), F.length(digits).alias("b"), digits.alias("c"), pid.alias("d"),
        link.alias("link")))).alias("__links"))
    frags = grouped.select("index_name", F.concat(
        F.lit("<p>"), text.escape_text(F.col("index_name")), F.lit("..."),
        F.array_join(F.transform("__links", lambda x: x["link"]), ", "), F.lit("</p>")).alias("fragment"))
    return global_row_number(frags, ids.pt_order(F.col("index_name"))).select("pos", "fragment")


def document_body(prepared: DataFrame) -> DataFrame:
    """Body fragments: nested chapter divisions (slug anchors), topic sections (hashed anchors)
    and every record block, one fragment each, in publication order.

    Records without authors, topic or chapter are kept, under an unclassified chapter or topic
    placed last. Records and headings are put in order first and their text is built afterwards, so
    the sort neither builds a block twice nor stores it.
    """
    topics = prepared.select("chapter", "topic").distinct()
    chapters = prepared.select("chapter").distinct()
    ch, tp = shown_chapter(F.col("chapter")), shown_topic(F.col("topic"))
    h1 = F.concat(F.lit('<div><h1><a name="'), text.slug(ch), F.lit('">'), text.escape_text(ch), F.lit("</a></h1>"))
    h2 = F.concat(F.lit('<div><h2><a name="'), topic_key(ch, tp), F.lit('">'), text.escape_text(tp),
                  F.lit("</a></h2>"))

    def around(level: str, opening: Column) -> Column:
        """The line before and the line after all that a division holds."""
        return F.inline(F.array(*[F.struct(F.lit(side).alias(level), line.alias("heading"))
                                  for side, line in ((0, opening), (2, F.lit("</div>")))]))

    rows = (_narrow(prepared, BLOCK_COLUMNS).withColumns({level: F.lit(1) for level in ("in_body", "in_chapter", "in_topic")})
            .unionByName(topics.select("*", F.lit(1).alias("in_body"), F.lit(1).alias("in_chapter"),
                                       around("in_topic", h2)), allowMissingColumns=True)
            .unionByName(chapters.select("*", F.lit(1).alias("in_body"), around("in_chapter", h1)),
                         allowMissingColumns=True)
            .unionByName(prepared.sparkSession.range(1).select(around("in_body", F.lit("<div>"))),
                         allowMissingColumns=True))
    chapter, *topic = publication_keys()
    order = [F.col("in_body"), chapter, F.col("in_chapter"), *topic, F.col("in_topic"), *record_order()]
    numbered = with_bylines(prep.with_markup(global_row_number(rows, order)))
    return numbered.select("pos", F.coalesce("heading", record_block()).alias("fragment"))


def xml_dump(prepared: DataFrame) -> DataFrame:
    """XML dump fragments: ``<dumps>``, one article element per record in key order, then
    ``</dumps>``. Each article carries fixed attributes, the escaped title, the abstract markup
    and the record's JSON metadata (escaped).

    Characters that XML forbids become spaces, or escapes inside the JSON, so the document parses
    whatever the texts hold. The records are put in order before their text is built.
    """
    def element(tag: str, content: Column) -> Column:
        return F.when(content.isNull(), F.lit(f"<{tag}/>")).otherwise(
            F.concat(F.lit(f"<{tag}>"), content, F.lit(f"</{tag}>")))

    metadata_columns = [c for c in SUBMISSION_COLUMNS if c not in contrib.METADATA_EXCLUDED]
    ends = prepared.sparkSession.range(1).select(F.inline(F.array(
        F.struct(F.lit(0).alias("in_dump"), F.lit("<dumps>").alias("heading")),
        F.struct(F.lit(2).alias("in_dump"), F.lit("</dumps>").alias("heading")))))
    rows = (_narrow(prepared, (*metadata_columns, "pub_id")).withColumn("in_dump", F.lit(1))
            .unionByName(ends, allowMissingColumns=True))
    numbered = global_row_number(rows, [F.col("in_dump"), F.col("record_id")])
    with_meta = contrib.with_metadata(with_contributors(prep.with_markup(numbered)), metadata_columns)
    metadata = F.col("metadata")
    for forbidden in ("\ufffe", "\uffff"):
        metadata = F.replace(metadata, F.lit(forbidden), F.lit(f"\\u{ord(forbidden):04x}"))
    article = F.concat(
        F.lit('<article-dump version_id="1" article_id="'), F.col("record_id").cast("string"),
        F.lit('" pub_id="'), text.xml_safe(text.escape_attribute(F.col("pub_id"))),
        F.lit('" status="working" dtd_label="simple-jatsfront-level1">'
              '<article dtd-version="1.0" article-type="congress-abstract" specific-use="interchange">'),
        element("article-title", text.xml_safe(text.escape_text(F.col("title")))),
        element("abstract", text.xml_safe(F.col("abstract_xml"))),
        F.lit("</article>"), element("metadata_json", text.escape_text(metadata)),
        F.lit("</article-dump>"))
    return with_meta.select("pos", F.coalesce("heading", article).alias("fragment"))


def document_outline(spark: SparkSession, body_path: str) -> DataFrame:
    """Heading and identifier lines of a written body document, with their line numbers."""
    lines = read_document(spark, body_path)
    return lines.where(F.col("line").contains("<h") | F.col("line").contains("abstractid"))


def link_integrity_check(spark: SparkSession, documents: dict[str, str], body: str = "body") -> DataFrame:
    """Links of the other documents whose key has a number of body anchors other than one.

    Records that share a public identifier (repeated panels) share an anchor name, so each such
    identifier gives a row with its number of records; otherwise correct documents give none.
    """
    def keys(path: str, attribute: str) -> DataFrame:
        found = F.regexp_extract_all("line", F.lit(f'<a {attribute}([^"]*)"'), 1)
        return read_document(spark, path).select(F.explode(found).alias("key")).select(
            text.unescape(F.col("key")).alias("key"))

    anchors = keys(documents[body], 'name="').groupBy("key").agg(F.count(F.lit(1)).alias("n_targets"))
    links = [keys(path, 'href="#').distinct().select(F.lit(name).alias("document"), "key")
             for name, path in documents.items() if name != body]
    return (reduce(DataFrame.unionByName, links).join(anchors, "key", "left")
            .select("document", "key", F.coalesce("n_targets", F.lit(0)).cast("bigint").alias("n_targets"))
            .where(F.col("n_targets") != 1))


# Reference SQL (DuckDB dialect, input tables registered as views under their own names).

PUBLICATION_ORDER_SQL = f"""
WITH ids AS ({prep.PUBLIC_IDS_SQL}),
keyed AS (
  SELECT s.record_id, {agg.CHAPTER_CASE_SQL} AS chapter, s.topic, i.pub_id,
         split_part(i.pub_id, chr(160), 1) AS prefix,
         regexp_extract(substr(i.pub_id, length(split_part(i.pub_id, chr(160), 1)) + 2),
                        '^0*([0-9]*)', 1) AS digits
  FROM submissions s JOIN ids i ON s.record_id = i.record_id
)
SELECT record_id, chapter, topic, pub_id,
       row_number() OVER (ORDER BY CASE chapter WHEN 'Oral' THEN 0 WHEN 'Pôster' THEN 1 ELSE 2 END,
                                   topic COLLATE pt NULLS LAST, topic NULLS LAST, prefix,
                                   length(digits), digits, pub_id, record_id) AS pos
FROM keyed
"""

ORDERED_CONCAT_SQL = f"""
WITH ordered AS ({PUBLICATION_ORDER_SQL})
SELECT chapter, topic, string_agg(pub_id, ', ' ORDER BY pos) AS ids
FROM ordered
GROUP BY chapter, topic
"""
