"""Group vectors that point almost the same way.

Spherical k-means, fitted on a bounded sample, assigns each vector to a cell.  A
vector near a border also visits the cells beyond it.  Within a cell its own
vectors meet all that are there in blocks, one matrix product each, and the vectors
linked by a block are handed on as stars around the smallest id: a block returns at
most one row per vector, never its pairs.  Stars that share a vector become one
group, of which the vector with the smallest id is kept.

Equal vectors are compared once, so any number of copies costs one vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.components import connected_components
from marketlane.functions.lineage import cut
from marketlane.llm.groups import join_members
from marketlane.sources.tables import table_path

SIMILAR = 0.95
#: Vectors of a cell on average, up to the most cells that are fitted.
CELL, MOST_CELLS = 6_400, 4_096
#: Vectors drawn to fit the cells.
SAMPLE = 32_768
FITTING_ROUNDS = 8
#: A vector visits a cell whose centre is at most this many standard deviations further than its own.  They are those
#: of the step between two vectors at the least similarity; in random directions, fewer than one such pair in a thousand is missed.
BORDER = 3.6
#: Vectors of a block, and rows of it that are multiplied at once.
BLOCK, SLICE = 16_384, 1_024


def usable(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vectors that have a direction, and their places in the column; all have one length."""
    places = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    values = column.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(len(places), -1)
    fine = np.isfinite(values).all(axis=1) & values.any(axis=1)
    # Adding zero turns negative zeros into positive ones.
    return values[fine] + values.dtype.type(0), places[fine]


def directions(values: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision."""
    v = values.astype(float)
    v /= np.abs(v).max(axis=1, keepdims=True, initial=0)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, places = usable(batch.column("vector"))
        digest = np.full(len(batch), None, object)
        digest[places] = [hashlib.md5(v.tobytes()).digest() for v in values]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digest, pa.binary())], names=["id", "digest"])


def fit_cells(sample: np.ndarray, cells: int, similar: float) -> np.ndarray:
    """Unit centres of at most ``cells`` cells.  No two start in one group of near copies."""
    centres = sample[:1]
    for v in sample[1:]:
        if len(centres) == cells:
            break
        if (centres @ v).max() < 2 * similar * similar - 1:
            centres = np.vstack([centres, v])
    for _ in range(FITTING_ROUNDS):
        sums = np.zeros_like(centres)
        for start in range(0, len(sample), SLICE):
            part = sample[start:start + SLICE]
            np.add.at(sums, (part @ centres.T).argmax(axis=1), part)
        length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _visits(vectors: np.ndarray, centres: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, whether it is the row's own cell)"""
    reach = BORDER * np.sqrt(2 * (1 - similar * similar) / vectors.shape[1])
    found = []
    for start in range(0, len(vectors), SLICE):
        near = vectors[start:start + SLICE] @ centres.T
        row, cell = np.nonzero(near >= near.max(axis=1, keepdims=True) - reach)
        found.append((row + start, cell, near.argmax(axis=1)[row] == cell))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int),) * 3


def _count(centres: np.ndarray, similar: float) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(centres), np.int64)
        for batch in batches:
            _, cell, _ = _visits(directions(usable(batch.column("vector"))[0]), centres, similar)
            sizes += np.bincount(cell, minlength=len(centres))
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(len(centres)), pa.int32()), "size": sizes})
    return count


def _deal(centres: np.ndarray, similar: float, blocks: np.ndarray) -> Callable:
    """Send each vector to its cells.  Block pair (i, j) compares the cell's own vectors in i with all in j."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, places = usable(batch.column("vector"))
            ids = batch.column("id").to_numpy()[places]
            copies = batch.column("copies").to_numpy()[places]
            row, cell, own = _visits(directions(values), centres, similar)
            block = ids[row] % blocks[cell]
            out = []
            for other in range(blocks[cell].max(initial=0)):
                there = other < blocks[cell]
                out.append((row, cell, block * 0 + other, block, own & (block == other), there))
                out.append((row, cell, block, block * 0 + other, own, there & own & (block != other)))
            for row, cell, i, j, own, keep in out:
                row, target = row[keep], (i == j)[keep] | ~own[keep]
                yield pa.RecordBatch.from_pydict({
                    "cell": pa.array(cell[keep], pa.int32()), "i": pa.array(i[keep], pa.int32()),
                    "j": pa.array(j[keep], pa.int32()), "own": own[keep], "target": target, "id": ids[row],
                    "copies": copies[row], "vector": pa.array([values[r].tobytes() for r in row], pa.binary())})
    return deal


def _compare(similar: float, kind: str) -> Callable:
    """Links of a block's own vectors to its targets, and for every linked vector the smallest id it hangs on."""
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id", kind="stable").drop_duplicates("id")
        ids, copies = block.id.to_numpy(), block.copies.to_numpy()
        vectors = directions(np.frombuffer(b"".join(block.vector), kind).reshape(len(block), -1))
        own, targets = np.flatnonzero(block.own), np.flatnonzero(block.target)
        star, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for start in range(0, len(own), SLICE):
            part = own[start:start + SLICE]
            linked = (vectors[part] @ vectors[targets].T >= similar) & (part[:, None] != targets)
            links[part] = linked @ copies[targets]
            for i in np.flatnonzero(linked.any(axis=1)):
                stars = np.unique(np.append(star[targets[linked[i]]], star[part[i]]))
                if len(stars) > 1:
                    star[np.isin(star, stars)] = stars[0]
        found = (links > 0) | (star != np.arange(len(ids)))
        return pd.DataFrame({"id": ids[found], "links": links[found], "star": ids[star[found]]})
    return compare


def similar_vectors(vectors: DataFrame, similar: float = SIMILAR, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Links and group of every vector: the id, n_links, component_id, kept.

    Two vectors are linked if their cosine, in double precision, is at least
    ``similar``.  ``n_links`` counts the others linked to a vector, ``component_id`` is
    the smallest id that links lead to, and the vector with that id is kept.  Vectors
    that are null, empty, all zero, or hold a null or non-finite component link with
    nothing and are kept, and so are those of another length than most.  Rows that
    repeat an id count once.  Rows without an id are left out, other columns are
    ignored, and an empty table gives an empty result.
    """
    floats = vectors.schema[vector_col].dataType.elementType.simpleString() == "float"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast(f"array<{'float' if floats else 'double'}>").alias("vector")) \
        .where("id is not null")
    lengths = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("n")).count()
    length = lengths.orderBy(F.desc("count"), "n").first()
    usual = rows.where(F.size("vector") == (length.n if length else 0))

    marked = cut(usual.mapInArrow(_digests, "id long, digest binary").groupBy("id").agg(F.min("digest").alias("digest")))
    total = marked.count()
    copied = cut(marked.where("digest is not null").groupBy("digest")
                 .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    nodes = cut(join_members(marked, copied, "digest", "copies", total).where("node is not null")
                .select("id", "node", "copies"))
    distinct = usual.join(nodes, "id", "left").where("node is null or node = id") \
        .select("id", "vector", F.coalesce("copies", F.lit(1)).alias("copies"))

    sample = usual.where(F.pmod(F.xxhash64("id"), F.lit(-(-total // SAMPLE) or 1)) == 0).select("vector").toArrow()
    fitted = directions(usable(sample.column("vector").combine_chunks())[0]) if total else np.zeros((0, 1))
    centres = fit_cells(fitted, min(MOST_CELLS, -(-total // CELL)), similar) if len(fitted) else np.eye(1, length.n if length else 1)
    sizes = usual.mapInArrow(_count(centres, similar), "cell int, size long").groupBy("cell").agg(F.sum("size").alias("n"))
    blocks = np.ones(len(centres), np.int64)
    for r in sizes.collect():
        blocks[r.cell] = -(-r.n // BLOCK) or 1
    dealt = distinct.mapInArrow(_deal(centres, similar, blocks), "cell int, i int, j int, own boolean, target boolean, "
                                "id long, copies long, vector binary")
    found = cut(dealt.groupBy("cell", "i", "j").applyInPandas(
        _compare(similar, "f4" if floats else "f8"), "id long, links long, star long"))

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("star").alias("b")))
    per = (found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
           .join(groups, "node", "full").join(copied.select("node", "copies"), "node", "full"))
    result = cut(per.select("node", "links", "label", F.coalesce("copies", F.lit(1)).alias("copies")))
    every = rows.select("id").distinct().join(nodes.select("id", "node"), "id", "left") \
        .select("id", F.coalesce("node", "id").alias("node"))
    group = F.coalesce("label", "node")
    return join_members(every, result, "node", "copies", total).select(
        F.col("id").alias(id_col), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        group.alias("component_id"), (F.col("id") == group).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near copies in the ``embeddings`` table."""
    return similar_vectors(spark.read.parquet(table_path(root, "embeddings")))
