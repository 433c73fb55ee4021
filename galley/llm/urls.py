"""Allow or block pages by address rules, and by what linked hosts suggest where no rule applies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm.exchange import stored

#: Personalised PageRank: share that is passed on, and by what part of itself a settled rank may still change in a round.
DAMPING, TOLERANCE = 0.85, 0.001
#: Rounds that run as one job, before their result is written and checked.
ROUNDS_PER_WRITE = 8
#: A host is blocked if more than this share of the evidence that reaches it is distrust.
BLOCK_SHARE = 0.5
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*([a-z][a-z0-9+.-]*://[^"'\s>]+)"""


def _host(url):
    """Between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_edges(pages: DataFrame) -> DataFrame:
    """Edges ``src``, ``dst``, ``weight`` between hosts: links on pages, and from each host to the domain above and back.

    A domain above has two labels at least, so that top-level domains don't join everything.
    """
    links = (pages.select(_host(F.col("url")).alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("to"))
             .select("src", _host(F.col("to")).alias("dst")).where("src <> '' AND dst <> '' AND src <> dst")
             .groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight")))
    labels = F.split("host", r"\.")
    above = (pages.select(_host(F.col("url")).alias("host")).distinct()
             .select(F.explode(F.transform(F.sequence(F.lit(0), F.greatest(F.size(labels) - 2, F.lit(0))),
                                           lambda i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))).alias("src"))
             .distinct().withColumn("dst", F.regexp_extract("src", r"^[^.]*\.(.*\..*)$", 1)).where("dst <> ''"))
    return (links.union(above.select("src", "dst", F.lit(1.0))).union(above.select("dst", "src", F.lit(1.0)))
            .groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def propagate(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of trust along the edges and of distrust against them.

    ``seeds`` has ``host``, ``kind`` (``trust`` or ``distrust``) and ``weight``. Returns ``host``, ``kind`` and
    ``rank`` for every host that evidence reaches, however far, once no rank changes by more than ``tolerance`` of itself.
    """
    both = (edges.select(F.lit("trust").alias("kind"), "src", "dst", "weight")
            .union(edges.select(F.lit("distrust"), F.col("dst"), F.col("src"), "weight")))
    out = both.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    both = stored(both.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("total")).alias("share")), "host-edges")
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = stored(seeds.join(total, "kind").select("host", "kind", (F.col("weight") / F.col("total")).alias("rank")), "seeds")

    def passed_on(ranks: DataFrame) -> DataFrame:
        passed = (ranks.withColumnRenamed("host", "src").join(both, ["kind", "src"])
                  .select(F.col("dst").alias("host"), "kind", (DAMPING * F.col("share") * F.col("rank")).alias("rank")))
        return (passed.union(start.select("host", "kind", (1 - DAMPING) * F.col("rank")))
                .groupBy("host", "kind").agg(F.sum("rank").alias("rank")))

    ranks = start
    while True:
        for _ in range(ROUNDS_PER_WRITE - 1):
            ranks = passed_on(ranks)
        before = ranks.select("host", "kind", F.lit(0.0).alias("rank"), F.col("rank").alias("before"))
        moved = stored(passed_on(ranks).withColumn("before", F.lit(0.0)).union(before)
                       .groupBy("host", "kind").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")), "ranks")
        ranks = moved.select("host", "kind", "rank")
        if moved.where(F.abs(F.col("rank") - F.col("before")) > tolerance * F.col("rank")).isEmpty():
            return ranks


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Give every page a verdict: that of the longest rule that fits its address, else its host's standing.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. ``rules`` has ``host``, ``path``
    and ``verdict`` (``allow`` or ``block``); a rule fits its host and all subdomains if the page's path starts
    with the rule's. Hosts whose pages the rules allow are trusted, those whose pages they block distrusted, in
    proportion; both spread over the host graph. Returns one row per row: ``page_id``, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict``. Null addresses and those without ``://`` have an empty host
    and path and are allowed, as is any host that no evidence reaches.
    """
    parsed = pages.select("page_id", F.coalesce(_host(F.col("url")), F.lit("")).alias("host"),
                          F.coalesce(F.regexp_extract("url", r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))
    labels = F.split("host", r"\.")
    fitting = (parsed.select("host").distinct()
               .select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)),
                                                     lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("above"))
               .join(rules.select(F.col("host").alias("above"), F.col("path").alias("p"), "verdict"), "above")
               .groupBy("host").agg(F.collect_list(F.struct(F.length(F.concat("above", "p")).alias("n"), F.concat("above", "p").alias("rule"),
                                                            "verdict", "p")).alias("rules")))
    ruled = parsed.join(fitting, "host", "left").withColumn("best", F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["p"]))))
    seeds = (ruled.where("best IS NOT NULL").groupBy("host", F.when(F.col("best.verdict") == "allow", "trust").otherwise("distrust").alias("kind"))
             .agg(F.count("*").cast("double").alias("weight")))
    ranks = propagate(host_edges(pages), seeds)
    share = F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0)) / F.sum("rank")
    standing = ranks.groupBy("host").agg(F.when(share > BLOCK_SHARE, "block").otherwise("allow").alias("standing"))
    return ruled.join(standing, "host", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", "standing", F.lit("allow")).alias("verdict"))
