"""The printed edition: body, contents and author index laid out in numbered pages."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galley.functions import ids, names, text
from galley.operators import prepare as prep
from galley.operators.ordering import global_row_number
from galley.plans import documents
from galley.sources.storage import store_table, write_document

LINES_PER_PAGE = 60
CHARACTERS_PER_LINE = 100

# Records whose page breaks one task works out at a time.
RECORDS_PER_RUN = 20_000


def printed_paragraphs(block: Column) -> Column:
    """The text of a publication block's paragraphs as it appears in print, without tags."""
    inner = F.regexp_extract_all(block, F.lit(r"<p [^>]*/>|<p [^>]*[^/]>([^<]*+(?:<(?!/p>)[^<]*+)*+)</p>"), 1)
    return F.transform(inner, lambda p: text.unescape(F.regexp_replace(p, "<[^>]*>", "")))


def _break_pages(heights: np.ndarray, chapter_starts: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Follow units from several fill states of the page before them at once.

    ``used`` holds, for each state, the lines in use on that page. Returns for each unit and state the number of
    pages begun before the unit's first line (itself included) and the lines in use above it.
    """
    used, page = used.copy(), np.zeros(len(used), np.int64)
    pages, above = np.empty((len(heights) + 1, len(used)), np.int64), np.empty((len(heights) + 1, len(used)), np.int64)
    for i, height in enumerate(heights):
        turn = (used + height > LINES_PER_PAGE) | chapter_starts[i]
        page, used = page + turn, np.where(turn, 0, used)
        pages[i], above[i] = page, used
        page, used = page + (used + height - 1) // LINES_PER_PAGE, (used + height - 1) % LINES_PER_PAGE + 1
    pages[-1], above[-1] = page, used
    return pages, above


def paginate(units: DataFrame) -> DataFrame:
    """Add ``page`` and ``above``: the page, from 1, on which each unit begins, and the lines in use above it there.

    ``units`` has ``pos`` (from 1, without gaps), ``height`` in lines and ``starts_chapter``. Where a page ends
    depends on everything before it. So runs of units are followed from every possible fill state first, side by side;
    one row per run then tells which state each run really begins in.
    """
    states = np.arange(1, LINES_PER_PAGE + 1)
    runs = units.withColumn("run", F.floor((F.col("pos") - 1) / RECORDS_PER_RUN))

    def follow(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("pos")
        pages, above = _break_pages(run.height.to_numpy(), run.starts_chapter.to_numpy(), states)
        return pd.DataFrame({"run": [run.run.iloc[0]], "pages": [pages[-1]], "used": [above[-1]]})

    outcomes = runs.select("run", "pos", "height", "starts_chapter").groupBy("run").applyInPandas(
        follow, "run long, pages array<long>, used array<long>")
    def chain(outcomes: pd.DataFrame) -> pd.DataFrame:
        page, used, begins = 0, LINES_PER_PAGE, []
        for run in outcomes.sort_values("run").itertuples():
            begins.append((run.run, page, used))
            page, used = page + run.pages[used - 1], run.used[used - 1]
        return pd.DataFrame(begins, columns=["run", "first_page", "first_used"])

    begins = outcomes.groupBy().applyInPandas(chain, "run long, first_page long, first_used long")

    def settle(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("pos")
        pages, above = _break_pages(run.height.to_numpy(), run.starts_chapter.to_numpy(), run.first_used.to_numpy()[:1])
        return pd.DataFrame({"pos": run.pos, "page": run.first_page + pages[:-1, 0], "above": above[:-1, 0]})

    placed = (runs.join(begins, "run").select("run", "pos", "height", "starts_chapter", "first_page", "first_used")
              .groupBy("run").applyInPandas(settle, "pos long, page long, above long"))
    return units.join(placed, "pos")


def lay_out(submissions: DataFrame, folder: str) -> DataFrame:
    """One row per record in publication order: its paragraphs and the place of each on the printed pages.

    ``headings`` counts the chapter and topic headings directly before the record, which stay with it.
    Only line counts take part in sorting and page breaking; the text joins them at the end. ``index_names`` holds the
    keys of the record's authors in the author index.
    """
    index_names = F.array_distinct(F.transform("contributors", lambda x: names.index_name(x["full_name"])))
    blocks = store_table(documents.record_blocks(prep.identify_records(submissions), keep=("contributors",)).select(
        "record_id", "chapter", "topic", "pub_id", printed_paragraphs(F.col("block")).alias("paragraphs"),
        index_names.alias("index_names")), f"{folder}/blocks")
    lines = F.transform("paragraphs", lambda p: F.greatest(F.lit(1), F.ceil(F.length(p) / CHARACTERS_PER_LINE)).cast("long"))
    records = global_row_number(
        blocks.select("record_id", "chapter", "topic", "pub_id", F.aggregate(lines, F.lit(0).cast("long"), lambda a, n: a + n).alias("lines")),
        documents.publication_keys() + documents.record_order())
    topics = records.groupBy("chapter", "topic").agg(F.min("pos").alias("pos"))
    chapters = topics.groupBy("chapter").agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("starts_chapter"))
    headed = topics.select("pos").join(chapters, "pos", "left").select(
        "pos", F.coalesce("starts_chapter", F.lit(False)).alias("starts_chapter"))
    headings = F.when(F.col("starts_chapter"), 2).when(F.col("starts_chapter").isNotNull(), 1).otherwise(0)
    units = (records.join(headed, "pos", "left").withColumn("headings", headings)
             .withColumn("starts_chapter", F.coalesce("starts_chapter", F.lit(False)))
             .withColumn("height", F.col("lines") + F.col("headings")))
    page_of = lambda line: (F.col("page") + F.floor((F.col("above") + line) / LINES_PER_PAGE)).cast("long")
    placed = paginate(units).withColumns({"first_page": page_of(F.col("headings")), "last_page": page_of(F.col("height") - 1)})
    return store_table(placed.join(blocks.select("record_id", "paragraphs", "index_names"), "record_id"), f"{folder}/layout")


def _in_order(rows: DataFrame, order: list[Column]) -> DataFrame:
    """The rows dealt to tasks by ranges of ``order`` and sorted in each, as documents are written."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def printed_body(layout: DataFrame) -> DataFrame:
    """The body line by line in print order, each page under its number.

    The records are put in order before their paragraphs are cut into lines, so that the sort moves and samples
    whole records and no line is cut twice.
    """
    chapter, topic = documents.shown_chapter(F.col("chapter")), documents.shown_topic(F.col("topic"))
    headings = F.when(F.col("headings") == 2, F.array(chapter, topic)).when(F.col("headings") == 1, F.array(topic)).otherwise(F.array())
    one_line = F.lit(f"(?s).{{1,{CHARACTERS_PER_LINE}}}")
    cut = F.flatten(F.transform("paragraphs", lambda p: F.when(p == "", F.array(p)).otherwise(
        F.regexp_extract_all(F.translate(p, "\n\r\x0B\f", "    "), one_line, F.lit(0)))))
    at = F.col("above") + F.col("nth")
    number = F.concat(F.lit("— "), (F.col("page") + F.floor(at / LINES_PER_PAGE)).cast("string"), F.lit(" —"))
    return (_in_order(layout, [F.col("pos")])
            .select("page", "above", F.posexplode(F.concat(headings, cut)).alias("nth", "text"))
            .select(F.explode(F.when(at % LINES_PER_PAGE == 0, F.array(number, F.col("text"))).otherwise(F.array("text"))).alias("fragment")))


def printed_contents(layout: DataFrame) -> DataFrame:
    """Chapters and their topics in print order with the page on which each begins."""
    chapter, topic = documents.shown_chapter(F.col("chapter")), documents.shown_topic(F.col("topic"))
    entry = lambda title, line: F.struct(line.alias("line"), F.concat(
        title, F.lit(" ... "), (F.col("page") + F.floor((F.col("above") + line) / LINES_PER_PAGE)).cast("string")).alias("fragment"))
    both = F.when(F.col("headings") == 2, F.array(entry(chapter, F.lit(0)), entry(topic, F.lit(1)))).otherwise(F.array(entry(topic, F.lit(0))))
    return _in_order(layout.where("headings > 0").select("pos", F.inline(both)), [F.col("pos"), F.col("line")])


def printed_author_index(layout: DataFrame) -> DataFrame:
    """Each author in Portuguese order with the works and the pages on which they begin."""
    work = F.struct("pos", F.concat("pub_id", F.lit(", p. "), F.col("first_page").cast("string")).alias("shown"))
    lines = (layout.select(F.explode("index_names").alias("index_name"), work.alias("work")).groupBy("index_name")
             .agg(F.sort_array(F.collect_list("work")).alias("works"))
             .select("index_name", F.concat("index_name", F.lit(" ... "), F.array_join("works.shown", "; ")).alias("fragment")))
    return _in_order(lines, ids.pt_order(F.col("index_name")))


def printed_edition(submissions: DataFrame, out_dir: str) -> DataFrame:
    """Write ``printed-body``, ``printed-contents`` and ``printed-index`` under ``out_dir``, replacing earlier ones.

    Returns the first and last page of each record: ``(record_id, first_page, last_page)``.
    """
    layout = lay_out(submissions, out_dir)
    for name, lines in (("body", printed_body(layout)), ("contents", printed_contents(layout)), ("index", printed_author_index(layout))):
        write_document(lines.select("fragment", F.lit(0).alias("pos")), f"{out_dir}/printed-{name}", in_order=True)
    return layout.select("record_id", "first_page", "last_page")
