"""Lines that repeat across documents up to two edits, by a segment join.

A line is cut into one segment more than the edits allowed.  They leave at least
one segment whole, so a similar line holds it too: its first segment at the
start, its last one at the end, or the middle one moved by at most one
character.  Hashes of these segments are a line's keys.

1. Lines stand for themselves as hashes until it is known which of them appear
   once and share no key.  Most do; they are results as they are, and their text
   is never moved.
2. The other lines are merged with their copies and joined by their keys.  Letter
   counts drop most pairs inside the join.  The rest is verified by a banded edit
   distance that keeps a column of the band in the bits of one number.

The whole job is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.functions.components import connected_components
from marketlane.functions.lineage import cut
from marketlane.llm.expressions import let
from marketlane.sources.tables import table_path

#: Characters trimmed from both ends of a line.
BLANKS = " \t\r"
EDITS = 2
#: Characters of a line per edit allowed, up to EDITS: two edits make another word of a short one.
CHARS_PER_EDIT = 5
KEYS = ["first", "last", "middle", "before_middle", "after_middle"]
#: Lines are picked by a broadcast of up to so many hashes, by a shuffled join beyond.
BROADCAST_ROWS = 2_000_000


def _allowed(chars: Column) -> Column:
    """Edits between similar lines of which the shorter one has so many characters."""
    return F.least(F.lit(EDITS), F.floor(chars / CHARS_PER_EDIT).cast("int"))


def _rounded(chars: Column) -> Column:
    """A length rounded down in steps of an eighth to a quarter of it, at least two: similar lines are at most a step apart."""
    step = F.greatest(F.lit(2), F.pow(F.lit(2), F.floor(F.log2(chars)) - 2).cast("int"))
    return (F.floor(chars / step) * step).cast("int")


def _with_keys(lines: DataFrame) -> DataFrame:
    """Add ``chars``, ``own`` and ``KEYS``: one row per line and rounded length at which it has keys.

    These are its own length (``own`` is true) and, if similar shorter lines may have another, theirs.  The keys are
    hashes of a line's first, last and middle segment and of the two texts beside the middle one.  Lines that
    allow one edit have no middle segment, and shorter ones no keys.
    """
    chars, rounded = F.col("chars"), F.col("rounded")
    # In four bytes a character a segment is found without reading what stands before it.
    lines = lines.withColumn("wide", F.encode("line", "UTF-32")).withColumn("chars", F.shiftright(F.octet_length("wide"), 2))
    lines = lines.withColumn("top", F.when(chars >= CHARS_PER_EDIT, _rounded(chars)).otherwise(0))
    lines = lines.withColumn("below", F.when(chars > CHARS_PER_EDIT, _rounded(chars - EDITS)))
    lines = lines.withColumn("rounded", F.explode(F.array_compact(F.array("top", F.when(F.col("below") < F.col("top"), F.col("below"))))))

    two_edits = rounded >= EDITS * CHARS_PER_EDIT
    size = F.when(two_edits, F.floor(rounded / 3)).otherwise(F.floor(rounded / 2)).cast("int")

    def key(segment: int, start: Column) -> Column:
        return F.xxhash64(F.lit(segment), rounded, F.substring("wide", start * 4 + 1, size * 4))

    keys = [*(F.when(rounded > 0, key(*at)) for at in ((0, F.lit(0)), (2, chars - size))),
            *(F.when(two_edits, key(1, size + shift)) for shift in (0, -1, 1))]
    return lines.withColumn("own", rounded == F.col("top")).withColumns(dict(zip(KEYS, keys))).drop("wide", "top", "below", "rounded")


def _letters() -> Column:
    """For 64 classes of characters whether the line holds an odd number of them, as the bits of one number.

    The low bits of a character's code are its class, so each Latin letter has its own.
    """
    def add(odd: Column, letter: Column) -> Column:
        return odd.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter).bitwiseAND(F.lit(63))))

    return F.aggregate(F.split("line", ""), F.lit(0).cast("long"), add)


def _alike(a: str, b: str, edits: Column) -> Column:
    """Whether the letters allow the edits: each edit changes two counts at most by one."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= edits * 2


def _past_common_start(pair: Column) -> Column:
    """Both texts reversed, without the start that they share but for a few characters.

    The shared length is found in halving steps.  What is left of a text keeps
    more than EDITS characters, which the band needs.
    """
    most = F.length(pair.short) - (EDITS + 1)

    def longer(at: Column, width: Column) -> Column:
        same = F.substring(pair.long, at + 1, width) == F.substring(pair.short, at + 1, width)
        return F.when((at + width <= most) & same, at + width).otherwise(at)

    def rest(text: Column, at: Column) -> Column:
        return F.reverse(F.substring(text, at + 1, F.length(text)))

    widths = F.array(*(F.lit(1 << k) for k in range(16, 1, -1)))
    return let(F.aggregate(widths, F.lit(0), longer),
               lambda at: F.struct(rest(pair.long, at).alias("long"), rest(pair.short, at).alias("short")))


def banded_distance(x: str, y: str) -> Column:
    """Edit distance of two text columns, right up to EDITS and larger beyond."""
    longer = F.length(x) >= F.length(y)
    texts = F.struct(F.when(longer, F.col(x)).otherwise(F.col(y)).alias("long"),
                     F.when(longer, F.col(y)).otherwise(F.col(x)).alias("short"))
    # Twice reversed: what is left lies between the common start and the common end.
    middle = let(let(texts, _past_common_start), _past_common_start)
    # The characters are split once per pair: inside the function they are values, not expressions.
    return let(let(middle, lambda t: F.struct(F.split(t.long, "").alias("long"), F.split(t.short, "").alias("short"))),
               lambda chars: _distance(chars.long, chars.short))


def _distance(long: Column, short: Column) -> Column:
    """Banded distance of two arrays of characters.

    Bit k of a column stands for the long line's character i - EDITS + k beside
    character i of the short one.  The sum that spreads matches down the column
    is the only carry needed, so a character of the short line costs a fixed
    number of operations.
    """
    width = 2 * EDITS + 1
    mask = (1 << width) - 1
    fit = lambda x: x.bitwiseAND(F.lit(mask))
    bit = lambda x, at: F.shiftright(x, at).bitwiseAND(F.lit(1))
    diagonal = F.size(long) - EDITS

    def step(s: Column, i: Column) -> Column:
        c = F.get(short, i)
        same = sum((F.when(F.get(long, i - EDITS + k) == c, F.lit(1 << k)).otherwise(F.lit(0)) for k in range(1, width)),
                   F.when(F.get(long, i - EDITS) == c, F.lit(1)).otherwise(F.lit(0)))

        def after(x: Column) -> Column:
            return let(fit((x.bitwiseAND(s.vp) + s.vp).bitwiseXOR(s.vp).bitwiseOR(x).bitwiseOR(s.vn)), moved)

        def moved(d0: Column) -> Column:
            hp = fit(s.vn.bitwiseOR(F.bitwise_not(d0.bitwiseOR(s.vp))))
            hn = d0.bitwiseAND(s.vp)
            down = F.shiftright(d0, 1)
            # Down the diagonal to the long line's last character, then along it.
            moves = [F.when(i < diagonal, 1 - bit(d0, width - 1))]
            for k in range(2 * EDITS):
                moves.append(F.when(i - diagonal == k, bit(hp, width - 2 - k) - bit(hn, width - 2 - k)))
            return F.struct(fit(hn.bitwiseOR(F.bitwise_not(down.bitwiseOR(hp)))).alias("vp"), down.bitwiseAND(hp).alias("vn"),
                            (s.d + F.coalesce(*moves, F.lit(0))).alias("d"))

        return let(same, after)

    start = F.struct(F.lit(mask & ~((1 << EDITS) - 1)).alias("vp"), F.lit(0).alias("vn"), F.lit(EDITS).alias("d"))
    return F.aggregate(F.sequence(F.lit(0), F.size(short) - 1), start, step, lambda s: s.d)


def _exploded(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    line = F.col("line")
    # Trimming reads the whole line, which few need.
    loose = reduce(or_, (line.startswith(c) | line.endswith(c) for c in BLANKS))
    return docs.select(F.col(id_col).alias("doc"), F.explode(F.split(text_col, "\n")).alias("line")).select(
        "doc", F.when(loose, F.btrim(line, F.lit(BLANKS))).otherwise(line).alias("line")).where("line <> ''")


def _picked(marks: DataFrame) -> DataFrame:
    return F.broadcast(marks) if marks.count() <= BROADCAST_ROWS else marks


def _in_company(lines: DataFrame) -> DataFrame:
    """Hashes (``mark``) of the lines that appear more than once or share a key with another line."""
    # A common line meets its copies before it is spread over its keys.
    merged = _with_keys(lines).groupBy("mark", *KEYS).agg(F.count(F.lit(1)).alias("copies"))
    # Lines too short for keys have their own hash as one, which keeps them in the table.
    keys = F.array_compact(F.array(F.coalesce(KEYS[0], "mark"), *KEYS[1:]))
    held = merged.select("mark", "copies", F.explode(keys).alias("key"))
    return (held.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("key")))
            .where("copies > 1 or holders > 1").select("mark").distinct())


def _linked_pairs(lines: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of similar lines, each once, from ``n``, ``line`` and ``letters``."""
    keyed = _with_keys(lines)

    def side(name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.select(F.col("n").alias(name), F.col("chars").alias(f"chars_{name}"), F.col("letters").alias(f"letters_{name}"),
                           F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key"))

    more = F.col("chars_b") - F.col("chars_a")
    edits = _allowed(F.col("chars_a"))
    pairs = cut(side("a", keyed.where("own"), KEYS[:3]).join(side("b", keyed, KEYS), "key")
                .where((F.col("a") != F.col("b")) & (more >= 0) & (more <= edits) & _alike("letters_a", "letters_b", edits))
                .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    met = cut(pairs.select(F.col("a").alias("n")).unionByName(pairs.select(F.col("b").alias("n"))).distinct())
    texts = cut(lines.select("n", "line").join(_picked(met), "n", "left_semi"))

    # Comparing costs far more than moving a pair, so even a small table of pairs is spread over the tasks.
    spread = pairs.repartition(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    return cut(spread.join(texts.select(F.col("n").alias("a"), F.col("line").alias("x")), "a")
               .join(texts.select(F.col("n").alias("b"), F.col("line").alias("y")), "b")
               .where(banded_distance("x", "y") <= _allowed(F.least(F.length("x"), F.length("y")))).select("a", "b"))


def similar_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct line: ``line``, ``copies``, ``first_doc``, ``links`` and ``class_line``.

    Lines are cut at line feeds and trimmed of spaces, tabs and returns; empty
    ones are left out.  ``copies`` counts a line's appearances and ``first_doc``
    is the smallest id that holds it (null if none has an id).  ``links`` counts
    the other lines within two edits: one if the shorter line has fewer than ten
    characters, none if fewer than five.  ``class_line`` is the smallest line
    reachable over links, which a deduplicated corpus would keep.  Null and
    empty texts have no lines.  Other columns are ignored.
    """
    every = _exploded(docs, id_col, text_col).withColumn("mark", F.xxhash64("line"))
    company = _picked(cut(_in_company(every)))
    alone = every.join(company, "mark", "left_anti").select(
        "line", F.lit(1).cast("long").alias("copies"), F.col("doc").alias("first_doc"), F.lit(0).cast("long").alias("links"),
        F.col("line").alias("class_line"))

    lines = cut(every.join(company, "mark", "left_semi").groupBy("line").agg(F.count(F.lit(1)).alias("copies"), F.min("doc").alias("first_doc"))
                .withColumn("n", F.monotonically_increasing_id()).withColumn("letters", _letters()))
    links = _linked_pairs(lines)
    counts = (links.select("a").unionByName(links.select(F.col("b").alias("a")))
              .groupBy("a").agg(F.count(F.lit(1)).alias("links")).withColumnRenamed("a", "n"))
    members = cut(connected_components(links).withColumnRenamed("node", "n").join(lines.select("n", "line"), "n"))
    smallest = members.groupBy("label").agg(F.min("line").alias("class_line"))
    classes = members.select("n", "label").join(smallest, "label").join(counts, "n").select("n", "links", "class_line")
    return alone.unionByName(lines.join(classes, "n", "left").select(
        "line", "copies", "first_doc", F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("class_line", "line").alias("class_line")))


def line_members(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and distinct line: its id, the columns of ``similar_lines`` and ``kept``.

    Of each class one copy is kept: ``class_line`` in the document with the
    smallest id.  Documents without an id count as one.
    """
    lines = similar_lines(docs, id_col, text_col)
    # Only one document holds a line that appears once.  The holders of the others are found by two
    # hashes of the line, so its text does not move with every document.
    marks = [F.xxhash64("line").alias("mark"), F.xxhash64(F.lit(1), "line").alias("mark2")]
    held = _exploded(docs, id_col, text_col).select("doc", *marks).distinct()
    holders = (lines.where("copies = 1").withColumn("doc", F.col("first_doc"))
               .unionByName(held.join(lines.where("copies > 1").select("*", *marks), ["mark", "mark2"]).drop("mark", "mark2")))
    kept = (F.col("line") == F.col("class_line")) & F.col("doc").eqNullSafe(F.col("first_doc"))
    return holders.select(F.col("doc").alias(id_col), "line", "copies", "first_doc", "links", "class_line", kept.alias("kept"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Similar lines of the ``documents`` table and the documents that hold them."""
    return line_members(spark.read.parquet(table_path(root, "documents")))
