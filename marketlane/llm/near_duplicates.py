"""Near-duplicate documents by MinHash bands, odd sketches and full shingle sets.

A document is the set of its distinct five-word shingles.  Two documents are
linked when their sets have a Jaccard similarity of at least 0.75, and a group
is everything reachable over links.

1. Each text becomes 255 MinHash samples.  Runs of five samples form 51 bucket
   keys; two texts at the threshold share no bucket in about one of a million
   cases.  The samples are also folded into an odd sketch: 1,024 parity bits
   whose XOR population count estimates how many samples differ.
2. Texts with equal sets are one node from then on.  Very common texts find
   theirs in a small table, so that their copies never meet in one task.
3. Every node is compared with the smallest node of each of its buckets.  The
   sketches pick the most similar one, the full sets confirm the link.  This
   joins most of a large group without pairing its members.
4. Only buckets that still hold several groups remain.  They are compared in
   blocks of bounded size, across groups only; the sketches drop pairs that are
   clearly below the threshold and the full sets decide the rest.  A block
   returns the few links that join its groups.

So no pair that shares a bucket is left undecided, and no step lists all pairs
of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.components import connected_components
from marketlane.functions.lineage import cut
from marketlane.sources.tables import table_path

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 51, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
BLOCK = 1024
#: Texts that more than one in this many rows repeat find their group without a shuffle; there are fewer such texts than this.
COMMON = 1000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of ``text``.

    Words are runs of anything but ASCII white space, with A-Z lowered.  A text
    with fewer than five words is one shingle; without words it has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mix(out * _ODD + hashes[i:i + len(out)])
    return np.unique(out)


def _samples(shingles: np.ndarray, mult: np.ndarray, add: np.ndarray) -> np.ndarray:
    """One minimum per hash function, over slices so that long texts stay within memory."""
    x = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    low = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 1024):
        np.minimum(low, (mult * x[None, i:i + 1024] + add).min(axis=1), out=low)
    return low


def _fold(low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys (rows x BANDS) and odd sketches (rows x bytes) of MinHash samples."""
    wide = low.astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(low), BANDS)).copy()
    for r in range(ROWS):
        keys = _mix(keys * _ODD + wide[:, r::ROWS])
    place = _mix(wide * _ODD + np.arange(SAMPLES, dtype=np.uint64)) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    sketch = np.empty((len(low), SKETCH_BITS // 8), np.uint8)
    for i in range(0, len(low), 256):
        part = place[i:i + 256].astype(np.int64)
        flat = (part + np.arange(len(part))[:, None] * SKETCH_BITS).ravel()
        odd = np.bincount(flat, minlength=len(part) * SKETCH_BITS) & 1
        sketch[i:i + 256] = np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)
    return keys.view(np.int64), sketch


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(20)
    mult = (rng.integers(0, 1 << 32, (SAMPLES, 1), np.uint32) | np.uint32(1))
    add = rng.integers(0, 1 << 32, (SAMPLES, 1), np.uint32)
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            sets = [shingle_hashes(t.as_py()) for t in batch.column(2)]
            sizes = np.array([len(s) for s in sets], np.int64)
            full = sizes > 0
            low = np.array([_samples(s, mult, add) for s in sets if len(s)], np.uint32).reshape(-1, SAMPLES)
            keys, sketch = _fold(low)
            rows = iter(sketch)
            ends = np.concatenate([[0], np.cumsum(np.where(full, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(sizes),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                pa.array([next(rows).tobytes() if f else None for f in full], pa.binary()),
            ], names=["id", "text_hash", "n_shingles", "digest", "buckets", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text in the last column by its shingle set."""
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            sets = pa.array([shingle_hashes(t.as_py()).tobytes() for t in batch.column(3)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sets], names=["id", "n_shingles", "sketch", "shingles"])


def _most_bits() -> int:
    """Differing sketch bits up to which a pair may reach the threshold (six standard deviations)."""
    share = PERCENT / 100
    differ = SAMPLES * (1 - share) + 6 * (SAMPLES * share * (1 - share)) ** 0.5
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differ)))


def _sketch_matrix(values) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint64).reshape(-1, SKETCH_BITS // 64)


def _near(sizes_a, sizes_b) -> np.ndarray:
    """Sets whose sizes alone allow the threshold."""
    return np.minimum(sizes_a, sizes_b) * 100 >= PERCENT * np.maximum(sizes_a, sizes_b)


def _estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the pairs (a, b) whose sketches allow a link; add the number of differing bits."""
    most = _most_bits()
    for pdf in batches:
        bits = np.bitwise_count(_sketch_matrix(pdf.sketch_a) ^ _sketch_matrix(pdf.sketch_b)).sum(axis=1)
        ok = (bits <= most) & _near(pdf.n_a.to_numpy(), pdf.n_b.to_numpy())
        yield pd.DataFrame({"a": pdf.a, "b": pdf.b, "bits": bits.astype(np.int64)})[ok]


def _linked(x: bytes, y: bytes) -> bool:
    """Whether two full shingle sets reach the threshold."""
    both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]), kind="stable")
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= PERCENT * (len(both) - shared)


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the pairs whose full shingle sets reach the threshold."""
    for pdf in batches:
        yield pdf.loc[[_linked(x, y) for x, y in zip(pdf.set_a, pdf.set_b)], ["a", "b"]]


def _links_across(block: pd.DataFrame) -> Iterator[tuple[int, int]]:
    """Confirmed links that join the groups of one block, no more than it takes to join them."""
    ids, sets, side = block.node.to_numpy(), block.shingles.to_numpy(), block.side.to_numpy()
    sizes, sketches = block.n_shingles.to_numpy(), _sketch_matrix(block.sketch)
    group = np.unique(block.label.to_numpy(), return_inverse=True)[1]
    rows, others = np.flatnonzero(side == block.low.iloc[0]), np.flatnonzero(side == block.high.iloc[0])
    most = _most_bits()
    for x in rows:
        left = others[(group[others] != group[x]) & _near(sizes[others], sizes[x])]
        if not len(left):
            continue
        bits = np.bitwise_count(sketches[left] ^ sketches[x]).sum(axis=1)
        for y in left[np.argsort(bits, kind="stable")[:np.count_nonzero(bits <= most)]]:
            if group[y] != group[x] and _linked(sets[x], sets[y]):
                group[group == group[y]] = group[x]
                yield ids[x], ids[y]


def _compare_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between different groups within each block of bounded size.

    Rows come sorted by ``bucket, low, high``, which name a block; ``side``
    tells which half of the block a row is from.
    """
    rest = None

    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf[["bucket", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        found = [x for s, e in zip(np.r_[0, cuts], np.r_[cuts, len(pdf)]) for x in _links_across(pdf.iloc[s:e])]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    for pdf in batches:
        pdf = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
        if not len(pdf):
            continue
        last = pdf.iloc[-1]
        same = (pdf.bucket == last.bucket) & (pdf.low == last.low) & (pdf.high == last.high)
        start = int(same.to_numpy().argmax())
        if start:
            yield links(pdf.iloc[:start])
        rest = pdf.iloc[start:]
    if rest is not None and len(rest):
        yield links(rest)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near-duplicate documents; one result row per input row.

    Columns: the id, ``n_shingles`` (size of the shingle set), ``component_id``
    (smallest id reachable over links, the row's own included) and ``kept``
    (whether the row has that smallest id).  The id is a whole number.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Texts of any length are compared whole.  An empty table gives an empty result.
    Rows that repeat an id count as one document: their groups are joined and
    they share ``kept``.  A row without an id links nothing; its
    ``component_id`` is null and it is kept.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    signed = cut(texts.mapInArrow(
        _signatures, "id long, text_hash long, n_shingles long, digest binary, buckets array<long>, sketch binary"))
    linkable = signed.where(F.col("id").isNotNull() & F.col("digest").isNotNull())
    nodes = cut(linkable.groupBy("digest").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")))
    common = nodes.where(F.col("copies") * COMMON > linkable.count()).select("digest", F.col("node").alias("common"))
    copies = linkable.select("id", "digest").join(F.broadcast(common), "digest", "left")
    owners = cut(copies.where("common is null").join(nodes, "digest").select("id", "node")
                 .unionByName(copies.where("common is not null").select("id", F.col("common").alias("node"))).distinct())

    chosen = linkable.join(owners.where("id = node").select("id"), "id", "left_semi")
    in_buckets = chosen.select(F.col("id").alias("node"), F.explode("buckets").alias("bucket"))
    pivots = (in_buckets.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("top"))
              .where("pivot < top").select("bucket", "pivot"))
    shared = cut(in_buckets.join(pivots, "bucket"))
    met = shared.select(F.col("node").alias("id")).distinct()
    # Most texts meet no other, so full sets are made only now, for those that do.
    compared = linkable.join(met, "id", "left_semi").select("id", "text_hash", "n_shingles", "sketch").dropDuplicates(["id", "text_hash"])
    sets = cut(texts.join(compared, ["id", "text_hash"]).select("id", "n_shingles", "sketch", "text")
               .mapInArrow(_full_sets, "id long, n_shingles long, sketch binary, shingles binary"))

    def side(name: str, *cols: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), *(F.col(c).alias(f"{k}_{name}") for c, k in
                                                      zip(cols, ("n", "sketch") if len(cols) == 2 else ("set",))))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
                .mapInPandas(_confirm, "a long, b long"))

    stars = shared.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    closest = (stars.join(side("a", "n_shingles", "sketch"), "a").join(side("b", "n_shingles", "sketch"), "b")
               .mapInPandas(_estimate, "a long, b long, bits long")
               .groupBy("a").agg(F.min(F.struct("bits", "b")).alias("best")).select("a", "best.b"))
    links = cut(confirmed(closest))
    same_document = owners.where("id <> node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    labels = cut(connected_components(links))

    labelled = cut(shared.select("bucket", "node").join(labels, "node", "left")
                   .select("bucket", "node", F.coalesce("label", "node").alias("label")))
    mixed = (labelled.groupBy("bucket")
             .agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count(F.lit(1)).alias("m"))
             .where("x <> y").select("bucket", F.ceil(F.col("m") / BLOCK).alias("blocks")))
    rows = (labelled.join(mixed, "bucket")
            .withColumn("side", F.pmod(F.xxhash64("node"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("bucket", "node", "label", "side", F.least("side", "other").alias("low"),
                    F.greatest("side", "other").alias("high"))
            .join(sets.select(F.col("id").alias("node"), "n_shingles", "sketch", "shingles"), "node"))
    across = (rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
              .mapInPandas(_compare_groups, "a long, b long").distinct())
    edges = links.unionByName(across).unionByName(same_document)
    groups = connected_components(edges).select(F.col("node").alias("id"), F.col("label").alias("group"))

    return signed.select("id", "n_shingles").join(groups, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("group", "id").alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == F.coalesce("group", "id"))).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of every document of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
