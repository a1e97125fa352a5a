"""Benchmark passages inside training documents, found through spaced seeds.

Two fixed masks pick six of eleven and six of seven neighbouring words and
ignore the rest.  Whatever two words of a thirteen-word passage are replaced,
at least one placement of a mask misses both, so its hash is found in both
texts.  Each hit fixes how the two texts line up; the words around it are then
compared one by one.  A leak is a stretch of 13 or more words in which every
run of 13 has at most two that differ.  A benchmark item of 5 to 12 words is found
by its first five and leaks only as a whole, word for word.

Everything is DataFrame functions.  Documents are hashed where they are read;
their hashes meet the benchmark's in a broadcast join while the benchmark has
at most ``BROADCAST_ROWS`` of them, and in a shuffled join beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.lineage import cut
from marketlane.llm.expressions import let
from marketlane.sources.tables import table_path

MASKS = ((0, 3, 7, 8, 9, 10), (0, 1, 2, 3, 5, 6))
#: Offsets that find an item with fewer than 13 words, from its first word on.
OPENING = (0, 1, 2, 3, 4)
WINDOW = 13
SUBSTITUTIONS = 2
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(df: DataFrame, text: str, masks: tuple, *keep: str) -> DataFrame:
    """One row (``keep``, size, at, mask, seed) per mask and word position; the seed is null where a mask hangs over the end."""
    least = len(OPENING) if OPENING in masks else WINDOW

    def seeds(h: Column) -> Column:
        return F.struct(F.size(h).alias("size"), F.when(F.size(h) >= least, F.flatten(F.transform(
            F.sequence(F.lit(0), F.size(h) - 1),
            lambda i: F.array(*(F.when(i + mask[-1] < F.size(h), F.xxhash64(*(F.get(h, i + offset) for offset in mask)))
                                for mask in masks))))).alias("seeds"))

    hashed = F.transform(_words(F.col(text)), lambda w: F.xxhash64(w))
    rows = df.select(*keep, let(hashed, seeds).alias("h")).select(*keep, "h.size", F.posexplode("h.seeds").alias("at", "seed"))
    return rows.select(*keep, "size", F.floor(F.col("at") / len(masks)).cast("int").alias("at"),
                       (F.col("at") % len(masks)).alias("mask"), "seed")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that share a passage.

    Columns: the document's id, the item's id, ``doc_word`` and ``item_word``
    (where the longest shared stretch starts, from 0), ``n_words`` (its length)
    and ``n_equal`` (its equal words).

    Null and empty texts share nothing, nor do items under five words: documents
    use such phrases without having seen the benchmark.  Rows that repeat an id are searched each and reported
    once.  Rows without a document id cannot be reported.  Other columns are
    ignored.
    """
    items = cut(benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item_text"))
                .distinct().withColumn("item", F.xxhash64("item_id", "item_text")))
    short = F.col("size") < WINDOW
    wanted = cut(_seeds(items, "item_text", (*MASKS, OPENING), "item")
                 .where(F.col("seed").isNotNull() & (short == (F.col("mask") == len(MASKS))) & (~short | (F.col("at") == 0)))
                 .select("item", F.col("at").alias("item_at"), "seed", short.alias("short")).distinct())
    masks = (*MASKS, OPENING) if not wanted.where("short").isEmpty() else MASKS
    wanted = wanted.drop("short")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body")).where(F.col("doc").isNotNull())
    found = _seeds(texts, "body", masks, "doc").select("doc", "at", "seed").join(wanted, "seed")
    hits = cut(found.select("doc", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    def compared(words: Column, item_words: Column) -> Column:
        n = F.least(F.size(words) - F.col("doc_from"), F.size(item_words) - F.col("item_from"))
        # An item under 13 words has to lie in the document whole.
        return F.when(n >= F.least(F.lit(WINDOW), F.size(item_words)), F.zip_with(
            F.slice(words, F.col("doc_from") + 1, n), F.slice(item_words, F.col("item_from") + 1, n),
            lambda a, b: (a == b).cast("int")))

    # Written out, so that each text is split into words once.
    lined_up = cut(hits.join(items, "item").join(texts, "doc")
                   .withColumn("doc_from", F.greatest("shift", F.lit(0)))
                   .withColumn("item_from", F.greatest(-F.col("shift"), F.lit(0)))
                   .select("doc", "item_id", "doc_from", "item_from", let(
                       F.struct(_words(F.col("body")).alias("d"), _words(F.col("item_text")).alias("i")),
                       lambda w: compared(w.d, w.i)).alias("same"))).where("same is not null")
    # Starts of the runs of 13 words that hold; a stretch joins those that overlap.
    run = F.least(F.lit(WINDOW), F.size("same"))
    equal = run - F.when(run < WINDOW, 0).otherwise(SUBSTITUTIONS)
    holding = lined_up.withColumn("run", run).withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("same") - run),
        lambda i: F.aggregate(F.slice("same", i + 1, run), F.lit(0), lambda s, x: s + x) >= equal))
    stretch = F.aggregate(
        "starts",
        F.struct(F.lit(-1).alias("lo"), F.lit(-1).alias("hi"), F.lit(-1).alias("best_lo"), F.lit(-1).alias("best_hi")),
        lambda s, i: F.when((s.lo >= 0) & (i <= s.hi), _grown(s, s.lo, i + F.col("run"))).otherwise(_grown(s, i, i + F.col("run"))))
    best = (holding.where(F.size("starts") > 0).withColumn("s", stretch)
            .withColumn("n_words", F.col("s.best_hi") - F.col("s.best_lo"))
            .withColumn("n_equal", F.aggregate(
                F.slice("same", F.col("s.best_lo") + 1, F.col("n_words")), F.lit(0), lambda s, x: s + x))
            .groupBy("doc", "item_id").agg(F.max(F.struct(
                "n_equal", "n_words", (-F.col("doc_from") - F.col("s.best_lo")).alias("d"),
                (-F.col("item_from") - F.col("s.best_lo")).alias("i"))).alias("m")))
    return best.select(F.col("doc").alias(id_col), "item_id", (-F.col("m.d")).alias("doc_word"),
                       (-F.col("m.i")).alias("item_word"), "m.n_words", "m.n_equal")


def _grown(s: Column, lo: Column, hi: Column) -> Column:
    """The current stretch lo..hi, and the longest so far."""
    longer = hi - lo > s.best_hi - s.best_lo
    return F.struct(lo.alias("lo"), hi.alias("hi"), F.when(longer, lo).otherwise(s.best_lo).alias("best_lo"),
                    F.when(longer, hi).otherwise(s.best_hi).alias("best_hi"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document of the ``documents`` table."""
    return find_leaks(spark.read.parquet(table_path(root, "documents")),
                      spark.read.parquet(table_path(root, "benchmark")))
