"""Secrets in documents, found through a trigram index of what each rule demands.

A text can only match a rule if it holds certain three-letter strings.  They are
derived from the rule's regular expression as alternatives of required trigrams.
An inverted index lists the documents of each such trigram; intersecting the
lists leaves few documents to run the expression on.  Rules without any required
trigram, such as long hexadecimal numbers, are run on every text instead.

The whole job is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as node
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.functions.lineage import cut
from marketlane.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds of secrets, in the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)
#: Kinds that the digest of base spans covers.
BASE = ("assign", "access", "hex")

_MOST_ALTERNATIVES = 64


def _strings(parsed) -> list[list[str]]:
    """Literal runs that every match holds, for each alternative of a parsed expression.

    A null byte marks a place where other characters may stand.
    """
    found = [""]
    for op, value in parsed:
        if op is node.LITERAL:
            options = [chr(value)]
        elif op is node.SUBPATTERN:
            options = _strings(value[-1])
        elif op is node.BRANCH:
            options = [s for branch in value[1] for s in _strings(branch)]
        elif op in (node.MAX_REPEAT, node.MIN_REPEAT) and value[0] == value[1] - 1 == 0 and len(value[2]) == 1:
            options = ["", *_strings(value[2])]
        elif op in (node.MAX_REPEAT, node.MIN_REPEAT) and value[0] > 0:
            options = [s + "\0" for s in _strings(value[2])]
        else:
            options = ["\0"]
        if len(found) * len(options) > _MOST_ALTERNATIVES:
            options = ["\0"]
        found = [a + b for a, b in product(found, options)]
    return found


def required_trigrams(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of lower-case trigrams, one of which a matching text holds whole; null if it may hold none."""
    sets = {frozenset(run[i:i + 3] for run in s.lower().split("\0") for i in range(len(run) - 2))
            for s in _strings(_parser.parse(pattern))}
    return None if frozenset() in sets else sorted(sets, key=sorted)


def index_trigrams(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, ``id``, ``version``) of the given trigrams; ``texts`` also has ``low``, the lower-case text."""
    held = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)))
    return texts.select("id", "version", F.explode(held).alias("trigram"))


def _by_rule(rules: tuple[Rule, ...], make) -> Column:
    return reduce(lambda rest, r: F.when(F.col("kind") == r.kind, make(r)).otherwise(rest), rules[1:], make(rules[0]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: its id and ``found``, an array of (start, order, kind, end).

    Places count code points, the end excluded; ``order`` is the rule's place.
    Matches of a rule are leftmost and do not overlap; one whose value is too
    short is dropped after the search.  Null and empty texts hold nothing.
    Rows that repeat an id are searched each.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("body")) \
        .withColumn("version", F.xxhash64("body"))
    queries = {r.kind: required_trigrams(r.pattern) for r in rules}
    full = [r for r in rules if queries[r.kind] is None]
    asked = [(r.kind, k, t, len(need)) for r in rules for k, need in enumerate(queries[r.kind] or ()) for t in need]
    hits = texts.select("id", "version", F.explode(F.array_compact(F.array(
        F.lit(None).cast("string"), *(F.when(F.col("body").rlike(r.pattern), F.lit(r.kind)) for r in full)))).alias("kind"))
    if asked:
        postings = index_trigrams(texts.select("id", "version", F.lower("body").alias("low")),
                                  sorted({t for _, _, t, _ in asked}))
        wanted = docs.sparkSession.createDataFrame(asked, "kind string, alternative int, trigram string, need int")
        matched = (postings.distinct().join(F.broadcast(wanted), "trigram")
                   .groupBy("id", "version", "kind", "alternative").agg(F.count(F.lit(1)).alias("n"), F.first("need").alias("need"))
                   .where("n = need").select("id", "version", "kind"))
        hits = hits.unionByName(matched)
    hits = cut(hits.groupBy("id", "version").agg(F.collect_set("kind").alias("kinds")))

    suspects = (texts.join(hits.select(F.col("id").alias("hit"), F.col("version").alias("v"), "kinds"),
                           F.col("id").eqNullSafe(F.col("hit")) & (F.col("version") == F.col("v")))
                .groupBy("id", "version").agg(F.first("body").alias("body"), F.first("kinds").alias("kinds"))
                .select("id", "version", "body", F.explode("kinds").alias("kind")))
    # What stands between the matches gives their places: the pieces before a match and the earlier matches add up.
    parts = suspects.select("id", "version", "kind", F.posexplode(F.arrays_zip(
        _by_rule(rules, lambda r: F.split("body", r.pattern, -1)).alias("gap"),
        _by_rule(rules, lambda r: F.regexp_extract_all("body", F.lit(r.pattern), F.lit(0))).alias("whole"),
        _by_rule(rules, lambda r: F.regexp_extract_all("body", F.lit(r.pattern), F.lit(r.group))).alias("value")))
        .alias("at", "m")).where("m.whole is not null")
    so_far = Window.partitionBy("id", "version", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    spans = (parts.withColumn("end", F.sum(F.length("m.gap") + F.length("m.whole")).over(so_far))
             .where(F.length("m.value") >= _by_rule(rules, lambda r: F.lit(r.least)))
             .groupBy("id", "version").agg(F.array_sort(F.collect_list(F.struct(
                 (F.col("end") - F.length("m.whole")).alias("start"),
                 _by_rule(rules, lambda r: F.lit(rules.index(r))).alias("order"), "kind", "end"))).alias("found"))
             .select(F.col("id").alias("hit"), F.col("version").alias("v"), "found"))
    return texts.select("id", "version").join(
        spans, F.col("id").eqNullSafe(F.col("hit")) & (F.col("version") == F.col("v")), "left").select(
        F.col("id").alias(id_col), F.coalesce("found", F.expr("cast(array() as " + spans.schema["found"].dataType.simpleString() + ")"))
        .alias("found"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document of the ``documents`` table: counts, a digest of the base spans, and all spans."""
    found = find_secrets(spark.read.parquet(table_path(root, "documents")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE),
                        F.sha2(listed(F.filter("found", lambda s: s.kind.isin(*BASE))), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
