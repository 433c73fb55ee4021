"""Corpus analytics: author productivity, collaboration clusters, sketches, near-duplicate
abstracts and topic suggestion."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from galley.functions import names
from galley.operators.prepare import recode_category
from galley.session import checkpoint_root, work_dir
from galley.sources.storage import store_table


def with_index_names(contributors: DataFrame) -> DataFrame:
    return contributors.withColumn("index_name", names.index_name(F.col("full_name")))


def author_productivity(contributors: DataFrame) -> DataFrame:
    """Per author index key: works, first authorships and corresponding authorships.

    Rows are first reduced to one per ``(author, record)``; that shuffle is keyed on both, so a
    prolific author is spread over many tasks, and the second grouping only adds small partial
    counts.
    """
    per_work = (with_index_names(contributors)
                .groupBy("index_name", "record_id")
                .agg(F.max((F.col("contrib_id") == 1).cast("int")).alias("first"),
                     F.max(F.col("is_corresponding").cast("int")).alias("corr")))
    return per_work.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("first").cast("bigint").alias("n_first"),
        F.sum("corr").cast("bigint").alias("n_corresponding"))


def top_authors(productivity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with most works, ties by index key; the limit is the report itself.

    Spark keeps a running top-k per task, so only ``k`` rows per task reach the final sort.
    """
    top = productivity.orderBy(F.col("n_records").desc(), F.col("index_name").asc()).limit(k)
    w = Window.orderBy(F.col("n_records").desc(), F.col("index_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "index_name", "n_records")


def coauthor_components(contributors: DataFrame) -> DataFrame:
    """Connected components of the co-authorship graph, labelled by their smallest author key.

    Authors are linked through the records they share (author, record, author), never through
    explicit author pairs, so a record with many authors costs one edge per author. Labels are
    propagated as minima author → record → author, with a shortcut to the label's own label
    (pointer jumping), until nothing changes; each round is two partially aggregated groupings
    and a many-to-one join, and is checkpointed to keep the lineage short.
    """
    checkpoint_root(contributors.sparkSession)
    edges = with_index_names(contributors).select("index_name", "record_id").distinct()
    edges = edges.checkpoint(eager=True)
    labels = edges.select("index_name").distinct().withColumn("component", F.col("index_name"))
    while True:
        per_record = (edges.join(labels, "index_name")
                      .groupBy("record_id").agg(F.min("component").alias("component")))
        new = (edges.join(per_record, "record_id").groupBy("index_name")
               .agg(F.min("component").alias("component")))
        # Shortcut: an author also takes its label's own label. Labels always name an author of
        # the same component, so this stays correct and roughly halves the remaining distance.
        hop = new.select(F.col("index_name").alias("__via"), F.col("component").alias("__next"))
        new = (new.join(hop, new["component"] == hop["__via"], "left")
               .select("index_name", F.least("component", F.coalesce("__next", "component")).alias("component")))
        new = new.checkpoint(eager=True)
        changed = (new.join(labels.withColumnRenamed("component", "__old"), "index_name")
                   .where(F.col("component") != F.col("__old")).limit(1).count())
        labels = new
        if not changed:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("index_name", "component", "component_size")


def approx_distinct_authors(contributors_with_chapter: DataFrame, chapters: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct author keys per chapter and overall.

    ``chapters`` lists the chapters to report (NULL included); a chapter without contributors
    gets 0. The sketch is merged across tasks, so no task sees all keys.
    """
    keyed = with_index_names(contributors_with_chapter)
    per = keyed.groupBy(F.col("chapter").alias("__ch")).agg(
        F.approx_count_distinct("index_name", rsd).alias("__e"))
    per_chapter = (chapters.select("chapter").distinct()
                   .join(per, F.col("chapter").eqNullSafe(F.col("__ch")), "left")
                   .select("chapter", F.coalesce("__e", F.lit(0)).alias("__e")))
    rows = per_chapter.select(F.lit("chapter").alias("scope"), "chapter",
                              F.col("__e").cast("double").alias("estimate"))
    total = keyed.agg(F.approx_count_distinct("index_name", rsd).cast("double").alias("estimate")).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("chapter"), "estimate")
    return rows.unionByName(total)


def abstract_length_quantiles(submissions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per chapter: exact count of abstracts and approximate 50/90/99% word-count quantiles.

    Words are maximal runs of characters other than ASCII white space and U+00A0. The quantile
    sketch has rank error at most 1/``accuracy`` of the row count.
    """
    words = F.regexp_count(F.col("abstract"), F.lit(r"[^ \t\n\x0B\f\r\u00A0]+"))
    df = recode_category(submissions).select("chapter", F.when(F.col("abstract").isNotNull(), words).alias("w"))
    q = F.percentile_approx("w", [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy("chapter").agg(F.count("w").alias("n"), q.alias("__q"))
    return out.select("chapter", "n", *[F.col("__q")[i].cast("double").alias(name)
                                        for i, name in enumerate(("q50", "q90", "q99"))])


# MinHash parameters: BANDS bands of ROWS hashes each. A pair with Jaccard similarity 0.9 shares
# at least one band with probability 1 - (1 - 0.9**5)**20 > 0.99999998.
BANDS = 20
ROWS = 5
SHINGLE_WORDS = 5


def _hash_params(n: int, seed: int = 20240611) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64)
    return a, b


_A, _B = _hash_params(BANDS * ROWS)


@F.pandas_udf(T.ArrayType(T.LongType()))
def minhash_signature(hashes: pd.Series) -> pd.Series:
    """MinHash signature of a set of 64-bit shingle hashes (multiply-shift hash family)."""
    def sig(h):
        x = np.asarray(h, dtype=np.int64).astype(np.uint64)
        with np.errstate(over="ignore"):
            mixed = (_A[:, None] * x[None, :] + _B[:, None]) >> np.uint64(32)
        return mixed.min(axis=1).astype(np.int64)
    return hashes.map(sig)


def shingle_sets(df: DataFrame, column: str = "abstract", size: int = SHINGLE_WORDS) -> DataFrame:
    """``(record_id, shingles)``: the distinct ``size``-word windows of the lower-cased text
    (words are runs of letters and digits); texts with fewer words have no row."""
    words = F.regexp_extract_all(F.lower(F.col(column)), F.lit(r"[\p{L}\p{N}]+"), 0)
    # "At least ``size`` words" tested on the raw text, so the word array is extracted once (a
    # filter on it would be pushed below its projection). Possessive runs keep the test linear.
    enough = F.lower(F.col(column)).rlike(r"([\p{L}\p{N}]++[^\p{L}\p{N}]++){%d}[\p{L}\p{N}]" % (size - 1))
    w = df.where(enough).select("record_id", words.alias("__w"))
    # Window k of the text is word k followed by the next size-1 words: zip the word array with
    # itself shifted by 1..size-1. Lambdas see only their arguments, so the word array is never
    # recomputed per element.
    n = F.size("__w") - (size - 1)
    windows = F.slice("__w", F.lit(1), n)
    for shift in range(1, size):
        windows = F.zip_with(windows, F.slice("__w", F.lit(1 + shift), n),
                             lambda a, b: F.concat(a, F.lit(" "), b))
    return w.select("record_id", F.sort_array(F.array_distinct(windows)).alias("shingles"))


def _jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_abstracts(submissions: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of different records whose abstracts' 5-word shingle sets have exact Jaccard
    similarity of at least ``threshold``.

    Records with identical shingle sets are collapsed to one representative first, so LSH
    candidates are found and verified once per distinct text; MinHash banding proposes
    candidate representative pairs, which are verified exactly on the shingle strings. Pairs are
    finally expanded back to every member record.

    Only a digest and the band hashes of each record are kept for the search. The shingles, many
    times as large as the texts, are built again for the few candidates. Their joins are merge joins:
    Spark estimates their size from the compressed input, and would send them through the driver.
    """
    digest = F.md5(F.array_join("shingles", "\n"))
    signed = shingle_sets(submissions).select(
        "record_id", digest.alias("__key"), minhash_signature(F.transform("shingles", lambda s: F.xxhash64(s))).alias("__sig"))
    folder = work_dir(submissions.sparkSession, "near-duplicates")
    sh = store_table(signed.select("record_id", "__key", F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64(i, F.slice("__sig", i * ROWS + 1, ROWS))).alias("buckets")), f"{folder}/signatures")
    reps = sh.groupBy("__key").agg(F.min("record_id").alias("rep"))
    members = store_table(sh.select("record_id", "__key").join(reps, "__key").select("record_id", "__key", "rep"), f"{folder}/members")
    firsts = members.where("record_id = rep").select("record_id", "__key")
    distinct = sh.join(firsts, ["record_id", "__key"], "left_semi")
    bands = distinct.select("record_id", F.posexplode("buckets").alias("band", "bucket"))
    a, b = bands.alias("a"), bands.alias("b")
    cand = store_table(
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
               & (F.col("a.record_id") < F.col("b.record_id")))
        .select(F.col("a.record_id").alias("ra"), F.col("b.record_id").alias("rb")).distinct(), f"{folder}/candidates")
    either = cand.select(F.explode(F.array("ra", "rb")).alias("record_id"))
    sets = store_table(shingle_sets(submissions.join(either, "record_id", "left_semi")).withColumn("__key", digest)
                       .join(firsts, ["record_id", "__key"], "left_semi").select("record_id", "shingles"), f"{folder}/shingles")
    sa = sets.select(F.col("record_id").alias("ra"), F.col("shingles").alias("sa")).hint("merge")
    sb = sets.select(F.col("record_id").alias("rb"), F.col("shingles").alias("sb")).hint("merge")
    rep_pairs = (cand.join(sa, "ra").join(sb, "rb")
                 .select("ra", "rb", _jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
                 .where(F.col("similarity") >= threshold))
    ma = members.select(F.col("rep").alias("ra"), F.col("record_id").alias("x"))
    mb = members.select(F.col("rep").alias("rb"), F.col("record_id").alias("y"))
    across = rep_pairs.join(ma, "ra").join(mb, "rb").select(
        F.least("x", "y").alias("record_id_a"), F.greatest("x", "y").alias("record_id_b"), "similarity")
    m1 = members.select("__key", F.col("record_id").alias("x"))
    m2 = members.select("__key", F.col("record_id").alias("y"))
    within = (m1.join(m2, "__key").where(F.col("x") < F.col("y"))
              .select(F.col("x").alias("record_id_a"), F.col("y").alias("record_id_b"),
                      F.lit(1.0).alias("similarity")))
    return across.unionByName(within)


def suggest_topics(training: DataFrame, targets: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Suggest a topic for each target record from its title and abstract.

    A multinomial naive Bayes model over TF-IDF word features is trained with Spark ML on the
    labelled records; every suggestion is one of the training topics.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer

    def text_of(df: DataFrame) -> DataFrame:
        return df.withColumn("__text", F.lower(F.concat_ws(" ", F.col("title"), F.col("abstract"))))

    indexer = StringIndexer(inputCol="topic", outputCol="label").fit(training)
    stages = [
        RegexTokenizer(inputCol="__text", outputCol="__tokens", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
        HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=num_features),
        IDF(inputCol="__tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(text_of(training)))
    decoded = IndexToString(inputCol="prediction", outputCol="suggested_topic", labels=indexer.labels)
    return decoded.transform(model.transform(text_of(targets))).drop(
        "__text", "__tokens", "__tf", "features", "rawPrediction", "probability", "prediction")
