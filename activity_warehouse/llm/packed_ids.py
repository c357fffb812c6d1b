"""Token-id files in a word-aligned code.

Ids are packed into 64-bit words: the top four bits select how many ids of which
width share the other 60 bits, so frequent (small) ids take less room.  An id too
wide for every shared layout escapes into a word of its own.  Every ``BLOCK`` ids
start a new word, and the file stores where each block starts, so a reader decodes
all blocks at once with array operations, or any one block alone.

A file row holds a run of whole documents: their ids, their token counts, the words
and the block offsets.  Files are Parquet, written by Spark, in ascending document
order over the whole folder.
"""

from __future__ import annotations

import codecs
import os
import string
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import warehouse_root
from .cluster import read_table, ship_package
from .words import slices

BLOCK = 512
#: (ids in a word, bits of each), by selector; the last is the escape.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12),
           (4, 15), (3, 20), (2, 30), (1, 60))
_COUNTS = np.array([n for n, _ in LAYOUTS])
_PAD = max(n for n, _ in LAYOUTS)
_BITS = np.array([n.bit_length() for n in range(1 << 16)], np.uint8)
#: Byte-level tokenizers write the bytes that Latin-1 can't print as the characters from U+0100 on.
_BYTE_CHARS = list(map(chr, range(256)))
for _i, _b in enumerate([*range(33), *range(127, 161), 173]):
    _BYTE_CHARS[_b] = chr(256 + _i)
_BYTE_CHARS = "".join(_BYTE_CHARS)
#: ASCII marks that are encoded apart from letters before them; an apostrophe can start a suffix.
_MARKS = string.punctuation.replace("'", "").encode()
ROW_IDS = 1 << 18
CACHED_WORDS = 1_000_000
#: Text encoded at once: the more, the fewer words are looked up again.
ENCODED_BYTES = 1 << 22
FILE_SCHEMA = ("shard int, first_token long, doc_ids array<long>, n_tokens array<long>, "
               "words binary, blocks binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ids below 2**60 into 64-bit words; also give the word at which each block starts."""
    ids = np.asarray(ids)
    rows = -(-len(ids) // BLOCK)
    if not rows:
        return np.zeros(0, np.uint64), np.zeros(1, np.uint32)
    if ids.max() >= 1 << 60:
        raise ValueError("ids must be below 2**60")
    grid = np.zeros((rows, BLOCK + _PAD), np.uint32 if ids.max() < 1 << 32 else np.uint64)
    whole = len(ids) // BLOCK
    grid[:whole, :BLOCK] = ids[:whole * BLOCK].reshape(whole, BLOCK)
    grid[whole:, :len(ids) - whole * BLOCK] = ids[whole * BLOCK:]

    # The widest id of the next n, for every start; the layout with most ids that fits wins.
    widest, n = _BITS[np.minimum(grid, len(_BITS) - 1)], 1
    wide = np.nonzero(grid >= len(_BITS))
    widest[wide] = np.frexp(grid[wide].astype(np.float64))[1]
    selector = np.full((rows, BLOCK), len(LAYOUTS) - 1, np.uint8)
    for s in range(len(LAYOUTS) - 2, -1, -1):
        count, width = LAYOUTS[s]
        while n < count:
            step = min(n, count - n)
            widest[:, :-step] = np.maximum(widest[:, :-step], widest[:, step:])
            n += step
        selector[widest[:, :BLOCK] <= width] = s

    # Walk all blocks in step, a word at a time, to mark where words start.
    starts = np.zeros((rows, BLOCK), bool)
    length = np.full(rows, BLOCK)
    length[-1] = len(ids) - BLOCK * (rows - 1)
    row, at = np.arange(rows), np.zeros(rows, np.int64)
    while len(row):
        starts[row, at] = True
        at = at + _COUNTS[selector[row, at]]
        more = at < length[row]
        row, at = row[more], at[more]
    row, at = np.nonzero(starts)
    s, first, flat = selector[row, at], row * grid.shape[1] + at, grid.ravel()
    out = s.astype(np.uint64) << np.uint64(60)
    for k, (count, width) in enumerate(LAYOUTS):
        own = np.flatnonzero(s == k)
        word = np.zeros(len(own), np.uint64)
        for i in range(count if len(own) else 0):
            word |= flat[first[own] + i].astype(np.uint64) << np.uint64(i * width)
        out[own] |= word
    return out, np.searchsorted(row, np.arange(rows + 1)).astype(np.uint32)


def unpack(packed: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` was given."""
    blocks = blocks.astype(np.int64)
    out = np.zeros((len(blocks) - 1, BLOCK + _PAD), np.uint64)
    flat, s = out.ravel(), (packed >> np.uint64(60)).astype(np.int64)
    if len(s):
        before = np.cumsum(_COUNTS[s]) - _COUNTS[s]
        shift = np.arange(len(blocks) - 1) * out.shape[1] - before[blocks[:-1]]
        first = before + np.repeat(shift, np.diff(blocks))
    for k, (count, width) in enumerate(LAYOUTS):
        own = np.flatnonzero(s == k)
        for i in range(count if len(own) else 0):
            flat[first[own] + i] = (packed[own] >> np.uint64(i * width)) & np.uint64((1 << width) - 1)
    return out[:, :BLOCK].ravel()[:n]


@cache
def _loaded(tokenizer: bytes) -> tuple[Callable, list[str], dict[bytes, bytes], dict[bytes, bytes]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer.decode())
    return model, [t.content.lower() for t in model.get_added_tokens_decoder().values()], {}, {}


def _lower_letters(word: bytes) -> bytes | None:
    """The word in lower case, if it is letters alone before and after, and in NFC."""
    text = word.decode()
    lower = text.lower()
    # Python lowers a sigma by its place in the word, tokenizers don't.
    if text.isalpha() and lower.isalpha() and "\u03a3" not in text and unicodedata.is_normalized("NFC", text):
        return lower.encode()
    return None


def encode_texts(texts: pa.Array, tokenizer: bytes, end_id: int) -> list[np.ndarray]:
    """Ids of each text (null: empty), followed by ``end_id``.

    For byte-level tokenizers that put texts in lower case and NFC, drop white space and
    never join letters with other characters: so each distinct word is encoded once, and
    the letters of one that has only marks after them go straight to the tokenizer's merge
    model.  A text that holds a control token is encoded whole.
    """
    model, controls, known, letters = _loaded(tokenizer)
    if len(known) > CACHED_WORDS:
        known.clear()
        letters.clear()

    def ids(some: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in model.encode_batch_fast(some, add_special_tokens=False)]

    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    whole = np.zeros(len(texts), bool)
    for control in controls:
        whole |= pc.match_substring(lower, control).to_numpy(zero_copy_only=False)
    split = pc.ascii_split_whitespace(pc.if_else(pa.array(whole), "", lower))
    found = split.flatten().dictionary_encode()
    distinct = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    merges, rest, marked = model.model, [], []
    for word in set(distinct) - known.keys():
        run = word.rstrip(_MARKS)
        if run not in letters:
            spelt = run if run.isalpha() else _lower_letters(run)
            if not spelt:
                rest.append(word)
                continue
            pieces = merges.tokenize(codecs.charmap_decode(spelt, "strict", _BYTE_CHARS)[0])
            letters[run] = array("I", [t.id for t in pieces]).tobytes()
        if len(run) == len(word):
            known[word] = letters[run]
        else:
            marked.append((word, run, word[len(run):]))
    rest += {m for _, _, m in marked} - known.keys() - set(rest)
    known.update(zip(rest, ids([w.decode() for w in rest])))
    known.update((w, letters[run] + known[marks]) for w, run, marks in marked)

    # Each text is its words' ids, then the end id or, for a text encoded whole, all its ids.
    end, held = array("I", [end_id]).tobytes(), np.flatnonzero(whole)
    table = [*map(known.__getitem__, distinct), end, *(i + end for i in ids(texts.take(pa.array(held)).to_pylist()))]
    last = np.full(len(texts), len(distinct))
    last[held] += 1 + np.arange(len(held))
    ends = np.cumsum(pc.list_value_length(split).to_numpy())
    rows = np.insert(found.indices.to_numpy(), ends, last)
    sizes = np.fromiter(map(len, table), np.int64, len(table)) // 4
    starts, size = np.cumsum(sizes) - sizes, sizes[rows]
    after = np.cumsum(size)
    flat = np.frombuffer(b"".join(table), np.uint32)
    out = flat[np.repeat(starts[rows] - after + size, size) + np.arange(after[-1])]
    return np.split(out, after[ends + np.arange(len(texts))][:-1])


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, add ``end_id``, and write the ids in ascending document order.

    A null text counts as empty and gives ``end_id`` alone; a null id sorts first; rows
    that repeat an id are kept, ordered by text.  Other columns are ignored.  An empty
    table gives a folder without rows.
    """
    ship_package(documents.sparkSession)
    with open(tokenizer_file, "rb") as f:
        tokenizer = documents.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        docs, parts, held = [], [], 0

        def row() -> pa.RecordBatch:
            packed, blocks = pack(np.concatenate(parts))
            return pa.record_batch([
                pa.array([shard], pa.int32()), pa.array([first], pa.int64()), pa.array([docs], pa.list_(pa.int64())),
                pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
                pa.array([packed.tobytes()], pa.binary()), pa.array([blocks.tobytes()], pa.binary())],
                names=["shard", "first_token", "doc_ids", "n_tokens", "words", "blocks"])

        for batch in slices(batches, size=ENCODED_BYTES):
            encoded = encode_texts(batch.column("text"), tokenizer.value, end_id)
            for doc, ids in zip(batch.column("id").to_pylist(), encoded):
                docs.append(doc)
                parts.append(ids)
                held += len(ids)
                if held >= ROW_IDS:
                    yield row()
                    first, docs, parts, held = first + held, [], [], 0
        if docs:
            yield row()

    (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder: doc_id, start (ids of all documents before it), n_tokens,
    and ids_crc32, the checksum of its ids as little-endian unsigned 32-bit integers."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(lengths)
                ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["blocks"], np.uint32),
                             int(ends[-1])).astype("<u4")
                yield pa.record_batch([
                    pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["first_token"] + ends - lengths), pa.array(lengths),
                    pa.array([zlib.crc32(part) for part in np.split(ids, ends[:-1])], pa.int64())],
                    names=["shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    ship_package(spark)
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = files.groupBy("shard").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    docs = files.mapInArrow(decode, "shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return docs.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("at") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and report each document as read back from them."""
    path = warehouse_root(spark, "token_files")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(read_table(spark, source_dir, "documents"), path,
                      os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path)
