"""Token ids of a corpus in files that give any single token without decoding a block.

A store is a Parquet table of blocks in ascending document order.  A block holds
the ids of whole documents as directly addressable codes: each id is cut into
bytes, the lowest bytes of all ids form level 0, and the next byte of those ids
that have one forms the next level.  A bitmap per level tells which ids go on,
and a directory of its population counts tells where: reading one id takes one
byte and one count per level.

Documents are sorted before they are tokenized, so every text is tokenized once,
in the task that writes it.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.functions.lineage import work_dir
from marketlane.sources.tables import table_path

#: Id written after each document.
END_ID = 0
#: A block closes with the document that brings it to so many ids.
BLOCK_IDS = 1 << 18
#: Word forms that are encoded in a row, and about how many bytes of text are cut at once.
JOINED, PORTION = 10_000, 12 << 20

_RANK_BYTES = 64
_BLOCK_SCHEMA = ("part int, block int, part_start long, n_ids long, doc_ids array<long>, doc_starts array<long>, "
                 "levels array<binary>, more array<binary>, ranks array<binary>")


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, continuation bitmaps and rank directories of unsigned 32-bit ids."""
    levels, more, ranks = [], [], []
    while True:
        goes_on = ids > 0xFF
        bits = np.packbits(goes_on, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), _RANK_BYTES), dtype=np.uint32) \
            if len(bits) else np.empty(0, np.uint32)
        levels.append((ids & 0xFF).astype(np.uint8).tobytes())
        more.append(bits.tobytes())
        ranks.append((np.cumsum(ones, dtype=np.uint32) - ones).astype("<u4").tobytes())
        ids = ids[goes_on] >> 8
        if not len(ids):
            return levels, more, ranks


def unpack(levels: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a block."""
    ids = np.frombuffer(levels[0], np.uint8).astype(np.uint32)
    at = np.arange(len(ids))
    for k in range(1, len(levels)):
        at = at[np.unpackbits(np.frombuffer(more[k - 1], np.uint8), count=len(at), bitorder="little").astype(bool)]
        ids[at] |= np.frombuffer(levels[k], np.uint8).astype(np.uint32) << np.uint32(8 * k)
    return ids


def id_at(block, i: int) -> int:
    """The id at place ``i`` of a block row, from one byte per level."""
    out = 0
    for k, level in enumerate(block["levels"]):
        out |= level[i] << (8 * k)
        bits = block["more"][k]
        if not bits[i >> 3] >> (i & 7) & 1:
            break
        start = (i >> 3) // _RANK_BYTES * _RANK_BYTES
        before = int.from_bytes(bits[start:i >> 3], "little").bit_count() + (bits[i >> 3] & ((1 << (i & 7)) - 1)).bit_count()
        i = int.from_bytes(block["ranks"][k][4 * (start // _RANK_BYTES):][:4], "little") + before
    return out


#: White space beyond ASCII, and characters that tokenizers may treat like it.
_OTHER_SPACE = "[\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{180e}\\x{2000}-\\x{200f}\\x{2028}-\\x{202f}\\x{205f}-\\x{2064}\\x{3000}\\x{feff}]"


def make_encoder(tokenizer_json: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from a column of texts to all their ids in a row, and how many each text has.

    Byte-level tokenizers never join a character to white space after it, so a
    text splits into word forms with the space before them.  These repeat: texts
    are cut many at a time, and only their distinct forms are encoded.  Other
    tokenizers encode each text whole, as do texts with white space beyond ASCII.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    spec = json.loads(tokenizer_json)
    before = spec.get("pre_tokenizer") or {}
    by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
               and not before.get("add_prefix_space") and not spec.get("normalizer")
               and not any(set(t["content"]) & set(" \t\n\v\f\r") or t["lstrip"] or t["rstrip"] or t["single_word"]
                           for t in spec.get("added_tokens", ())))
    # Bytes that each id stands for.  Byte-level tokenizers write every byte as one character.
    width = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        width[i] = len(token)
    for i, added in tokenizer.get_added_tokens_decoder().items():
        width[i] = len(added.content.encode())

    def encoded(forms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all forms, how many each form has, and where they begin."""
        def ids_of(texts: list[str]) -> list[np.ndarray]:
            return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        # Forms of a space and a word can be encoded in a row: the bytes of the ids tell where each one ends.
        joined = pc.match_substring_regex(forms, r"^[\t-\r ]+[^\t-\r ]+$").to_numpy(zero_copy_only=False) if by_word \
            else np.zeros(len(forms), bool)
        sizes = np.zeros(len(forms), np.int64)
        flat = []
        order = np.append(np.flatnonzero(joined), np.flatnonzero(~joined))
        for start in range(0, int(joined.sum()), JOINED):
            part = forms.take(pa.array(order[start:min(start + JOINED, int(joined.sum()))]))
            ids, = ids_of(["".join(part.to_pylist())])
            ends = np.searchsorted(np.cumsum(width[ids]), np.cumsum(pc.binary_length(part).to_numpy())) + 1
            sizes[order[start:start + len(part)]] = np.diff(ends, prepend=0)
            flat.append(ids)
        alone = ids_of(forms.take(pa.array(np.flatnonzero(~joined))).to_pylist())
        sizes[~joined] = [len(x) for x in alone]
        flat = np.concatenate([*flat, *alone, np.zeros(0, np.uint32)])
        # Back to the order of the forms.
        first = np.zeros(len(forms), np.int64)
        first[order] = np.cumsum(sizes[order]) - sizes[order]
        return flat, sizes, first

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        low, high = int(ends[0]), int(ends[-1])
        text = np.frombuffer(data, np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
        ends = ends - low
        # A form starts with each run of white space and with each text.
        space = (text == 32) | ((text >= 9) & (text <= 13))
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        whole = np.ones(len(texts), bool) if not by_word else \
            pc.match_substring_regex(texts, _OTHER_SPACE).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(whole):
            starts[ends[i]:ends[i + 1]] = False
        full = ends[:-1][ends[1:] > ends[:-1]]
        starts[full] = True
        cuts = np.append(np.flatnonzero(starts), len(text)).astype(np.int64)
        forms = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(text)]) \
            .dictionary_encode()
        flat, sizes, first = encoded(forms.dictionary)
        code = forms.indices.to_numpy()
        count = sizes[code]
        total = np.append(0, np.cumsum(count))
        place = np.repeat(first[code] - total[:-1], count)
        place += np.arange(total[-1])
        # Forms before the end of each text.
        until = total[np.searchsorted(cuts[:-1], ends)]
        return flat[place], np.diff(until)

    return encode


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of whole texts, each with about ``PORTION`` bytes or one longer text."""
    portion = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy().astype(np.int64)) // PORTION
    starts = [0, *np.flatnonzero(np.diff(portion)) + 1, len(batch)]
    for start, end in zip(starts, starts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _writer(tokenizer_json: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = make_encoder(tokenizer_json), TaskContext.get().partitionId()
        docs, starts, ids, size, block, before = [], [], [], 0, 0, 0

        def closed() -> pa.RecordBatch:
            levels, more, ranks = pack(np.concatenate(ids))
            row = dict(part=part, block=block, part_start=before, n_ids=size, doc_ids=docs, doc_starts=starts,
                       levels=levels, more=more, ranks=ranks)
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())),
                *((c, pa.list_(pa.binary())) for c in ("levels", "more", "ranks"))]))

        for batch in (part for b in batches for part in _portions(b)):
            flat, counts = encode(batch.column(1))
            # The end id after each document.
            flat = np.insert(flat, np.cumsum(counts), END_ID)
            ends = np.cumsum(counts + 1)
            for doc_id, start, end in zip(batch.column(0).to_pylist(), (ends - counts - 1).tolist(), ends.tolist()):
                docs.append(doc_id)
                starts.append(size)
                ids.append(flat[start:end])
                size += end - start
                if size >= BLOCK_IDS:
                    yield closed()
                    docs, starts, ids, size, block, before = [], [], [], 0, block + 1, before + size
        if docs:
            yield closed()
    return write


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Tokenize every text and write the ids to a new store at ``path``, in ascending id order.

    Each document ends with ``END_ID``, so a null or empty text is that id
    alone.  Rows that repeat an id are written each, next to one another; rows
    without an id come first.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_writer(tokenizer_json), _BLOCK_SCHEMA).write.parquet(path))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of a store with ``start``: the ids of all documents before the block."""
    blocks = spark.read.parquet(path)
    # One row per file part, far fewer than blocks or documents.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("first"))
    return blocks.join(starts, "part").withColumn("start", F.col("first") + F.col("part_start")).drop("first")


def read_token(spark: SparkSession, path: str, position: int) -> int | None:
    """The id at a position of the whole corpus; null beyond its end."""
    row = read_blocks(spark, path).where((F.col("start") <= position) & (F.col("start") + F.col("n_ids") > position)).first()
    return None if row is None else id_at(row, position - row["start"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["levels"], row["more"]).astype("<u4")
            ends = np.array([*row["doc_starts"][1:], row["n_ids"]])
            starts = np.array(row["doc_starts"])
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(ends - starts),
                pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)], pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start, n_tokens and the checksum of its ids."""
    return (read_blocks(spark, path).select("start", "n_ids", "doc_ids", "doc_starts", "levels", "more")
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenize_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a store of ``docs`` under the job's work folder and read its documents back."""
    spark = docs.sparkSession
    path = f"{work_dir(spark, 'token_store')}/{uuid.uuid4().hex}"
    write_tokens(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_documents(spark, path)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of every document of the ``documents`` table, read back."""
    return tokenize_table(spark.read.parquet(table_path(root, "documents")))
