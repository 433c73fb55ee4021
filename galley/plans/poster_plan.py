"""Poster areas by theme: similar posters hang together and no area is overfull."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galley.operators import prepare as prep
from galley.operators.ordering import global_row_number
from galley.operators.similarity import with_direction, word_weights
from galley.plans.documents import publication_keys, record_order
from galley.session import work_dir
from galley.sources.storage import store_table

# Posters of a day from which the dividing lines between its areas are learned.
SAMPLE_PER_DAY = 5000


def _divide(directions: np.ndarray, areas: int) -> list[tuple[int, bytes, float]]:
    """Halve the posters along the direction in which they differ most until each part fills one area.

    Gives ``(node, line, threshold)`` for every cut of the binary tree; node ``i`` has the children
    ``2 * i + 1`` and ``2 * i + 2``.
    """
    cuts, open_parts = [], [(0, directions, areas)]
    while open_parts:
        node, part, n = open_parts.pop()
        if n < 2 or len(part) < 2:
            continue
        line = np.linalg.svd(part - part.mean(0), full_matrices=False)[2][0].astype(np.float32)
        line *= np.sign(line[np.abs(line).argmax()])
        along = part @ line
        left = round(len(part) * (n // 2) / n)
        order = np.argsort(along, kind="stable")
        threshold = float(along[order[left]]) if left < len(part) else np.inf
        cuts.append((node, line.tobytes(), threshold))
        open_parts += [(2 * node + 1, part[order[:left]], n // 2), (2 * node + 2, part[order[left:]], n - n // 2)]
    return cuts


def theme_order(posters: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``path`` and ``along``: posters of a day sorted by them lie next to similar ones.

    The cuts are learned from a bounded number of posters a day and number one less than the day's areas, so
    the driver holds a few hundred numbers for each area of the venue.
    """
    by_chance = Window.partitionBy("presented_on").orderBy(F.xxhash64("record_id"), "record_id")
    sample = (posters.where("direction IS NOT NULL").select("presented_on", "direction", F.row_number().over(by_chance).alias("place"))
              .where(F.col("place") <= SAMPLE_PER_DAY).join(areas.select("presented_on", F.size("areas").alias("n")), "presented_on"))

    def learn(day: pd.DataFrame) -> pd.DataFrame:
        cuts = _divide(np.stack(day.direction), int(day.n.iloc[0]))
        return pd.DataFrame([(day.presented_on.iloc[0], *cut) for cut in cuts], columns=["presented_on", "node", "line", "threshold"])

    learned = sample.groupBy("presented_on").applyInPandas(learn, "presented_on date, node long, line binary, threshold double").collect()
    cuts = {(c.presented_on, c.node): (np.frombuffer(c.line, np.float32), c.threshold) for c in learned}

    @F.pandas_udf("struct<path:string,along:double>")
    def place(days: pd.Series, directions: pd.Series) -> pd.DataFrame:
        out = []
        for day, v in zip(days, directions):
            node, path, along = 0, "", 0.0
            while v is not None and (day, node) in cuts:
                line, threshold = cuts[day, node]
                along = float(v @ line)
                node, path = (2 * node + 1, path + "0") if along < threshold else (2 * node + 2, path + "1")
            out.append((path, along))
        return pd.DataFrame(out, columns=["path", "along"])

    return posters.withColumn("theme", place("presented_on", "direction"))


def _slots(posters: DataFrame, areas: DataFrame, order: list, name: str) -> DataFrame:
    """Fill each day's areas one after another with its posters in ``order``."""
    numbered = global_row_number(posters, [F.col("presented_on"), *order, F.col("record_id")])
    days = numbered.groupBy("presented_on").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    filled = numbered.join(days.join(areas, "presented_on", "left"), "presented_on")
    room = F.ceil(F.col("n") / F.size("areas"))
    return filled.select("record_id", F.get("areas", F.floor((F.col("pos") - F.col("first")) / room).cast("int")).alias(name))


def cohesion(plan: DataFrame, works: DataFrame, area: str) -> float:
    """Average likeness over all pairs of posters that share day and area.

    The likeness of all pairs of an area follows from the sum of its works' vectors, so no pair is formed.
    """
    terms = plan.where(F.col(area).isNotNull()).join(works, "record_id").select("presented_on", area, F.explode("words").alias("w"))
    alike = (terms.groupBy("presented_on", area, "w.term").agg(F.sum("w.weight").alias("total"), F.sum(F.pow("w.weight", F.lit(2))).alias("own"))
             .agg(F.sum(F.pow("total", F.lit(2)) - F.col("own")).alias("twice"))).first().twice
    pairs = plan.where(F.col(area).isNotNull()).groupBy("presented_on", area).count().agg(
        F.sum(F.col("count") * (F.col("count") - 1))).first()[0]
    return (alike or 0.0) / pairs if pairs else 0.0


def poster_area_plan(submissions: DataFrame) -> DataFrame:
    """``(record_id, presented_on, area)``: a poster keeps its day and gets one of that day's areas.

    Areas are filled in an order of themes; should filling them in publication order keep more similar posters
    together, that plan is taken.
    """
    folder = work_dir(submissions.sparkSession, "poster-plan")
    works = store_table(with_direction(word_weights(submissions)), f"{folder}/works")
    posters = prep.identify_records(submissions).where("chapter = 'Pôster' AND presented_on IS NOT NULL")
    areas = posters.groupBy("presented_on").agg(F.array_sort(F.collect_set("room")).alias("areas")).where(F.size("areas") > 0)
    narrow = store_table(posters.select("record_id", "presented_on", "chapter", "topic", "pub_id")
                         .join(works.select("record_id", "direction"), "record_id", "left"), f"{folder}/posters")
    by_theme = _slots(theme_order(narrow, areas).select("record_id", "presented_on", "theme"), areas, [F.col("theme")], "by_theme")
    by_topic = _slots(narrow.drop("direction"), areas, publication_keys() + record_order(), "by_topic")
    plan = store_table(narrow.select("record_id", "presented_on").join(by_theme, "record_id").join(by_topic, "record_id"), f"{folder}/plans")
    best = max(("by_theme", "by_topic"), key=lambda name: cohesion(plan, works.select("record_id", "words"), name))
    return plan.select("record_id", "presented_on", F.col(best).alias("area"))
