"""Groups of documents whose sets of word n-grams overlap by Jaccard similarity.

Two sets that are similar enough must share tokens (n-gram hashes) near the start of any
common order of the tokens; the longer the starts (prefixes) compared, the more tokens they
must share.  The join uses this twice:

1. In hash order, a document whose prefix holds too few tokens that occur elsewhere can
   have no partner.  This needs only counts of prefix tokens.
2. In order of frequency, rarest first, documents that share a prefix token are candidates.
   A document whose prefix would meet many others gets a longer one.  What two prefixes
   share, and what is left of the set whose prefix ends first, bounds what the sets can
   share; only pairs that pass this bound have their whole sets compared.

Documents with equal sets count as one throughout.  Candidates are first compared with the
smallest document of each token's list only; components found so are not compared again
inside, which settles most large groups of copies with little work.  What is left is
compared pair by pair in short lists, and in blocks of bounded size in long ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import warehouse_root
from .cluster import read_table, ship_package
from .components import connected_components, use_checkpoints
from .filters import bitmap, likely
from .words import mix, ngrams, slices, words

NGRAM = 5
#: Similarity of at least 80 / 100, kept as whole numbers so that ties are exact.
SHARE, OF = 80, 100
#: One more token to share for every so many of a document's, in hash order.
EXTRA = 8
#: Candidates that a document may expect before its prefix grows by a token for each doubling.
COST = 4096
BLOCK = 1024
#: Lists of so many sets give few enough pairs to list them all.
SHORT = 32
FILTER_BITS = range(20, 29)


def token_sets(texts: pa.Array, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, all in a row, and where each text starts.

    A text of fewer than ``n`` words has its whole sequence as its one token; one without words has none.
    """
    found = words(texts)
    tokens, first = ngrams(found, n)
    rows = found.rows[first]
    counts = np.bincount(found.rows, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < n))
    starts = np.cumsum(counts) - counts
    whole = np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        inside = counts[short] > k
        whole[inside] = mix(whole[inside] + found.hashes[starts[short][inside] + k] + np.uint64(k + 1))
    tokens, rows = np.concatenate([tokens, whole]), np.concatenate([rows, short])
    order = np.lexsort((tokens, rows))
    tokens, rows = tokens[order], rows[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
    tokens, rows = tokens[new], rows[new]
    return tokens, np.searchsorted(rows, np.arange(len(texts) + 1))


def least_overlap(size):
    """Tokens that a set of this size shares with any similar set, at least."""
    return -(-SHARE * size // OF)


def _digests(tokens: np.ndarray, at: np.ndarray) -> list[pa.Array]:
    """Two hashes that together identify a set."""
    out = []
    for salt in (0x51, 0xA7):
        sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(mix(tokens + np.uint64(salt)), out=sums[1:])
        out.append(pa.array((sums[at[1:]] - sums[at[:-1]]).view(np.int64)))
    return out


def _in_hash_order(tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all prefix tokens, and the document of each."""
    size = np.diff(at)
    length = np.minimum(size, size - least_overlap(size) + 1 + size // EXTRA)
    row = np.repeat(np.arange(len(size)), length)
    return np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length) + at[row], row


def measure_sets(documents: DataFrame) -> DataFrame:
    """doc_id, size, the two digests of every document's set, and its prefix in hash order (upper halves of the hashes)."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, at = token_sets(batch.column("text"))
            places, row = _in_hash_order(tokens, at)
            upper = (tokens[places] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(at))).astype(np.int32)), pa.array(upper))
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.diff(at)), *_digests(tokens, at), prefix],
                                  names=["doc_id", "size", "x", "y", "prefix"])

    return documents.mapInArrow(measure, "doc_id long, size long, x long, y long, prefix array<int>")


def _sized_bitmap(grams: DataFrame) -> Broadcast:
    """A bitmap of column gram with about 16 bits for each row, within ``FILTER_BITS``."""
    wanted = (16 * grams.count()).bit_length()
    return grams.sparkSession.sparkContext.broadcast(bitmap(grams, min(max(wanted, FILTER_BITS[0]), FILTER_BITS[-1])))


def possible_members(documents: DataFrame, measured: DataFrame) -> DataFrame:
    """Sets that may have a similar one: node (the smallest doc_id with that set), size, tokens."""
    distinct = measured.where("size > 0").groupBy("x", "y").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    prefixes = measured.select("doc_id", "size", "prefix").join(distinct, "doc_id", "left_semi")
    repeated = _sized_bitmap(prefixes.select(F.explode("prefix").alias("upper")).groupBy("upper").count().where(
        "count > 1").select(F.shiftleft(F.col("upper").cast("long"), 32).alias("gram")).checkpoint())

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, prefix = batch.column("size").to_numpy(), batch.column("prefix")
            row = np.repeat(np.arange(len(batch)), np.diff(prefix.offsets.to_numpy()))
            hashes = prefix.flatten().to_numpy().view(np.uint32).astype(np.uint64) << np.uint64(32)
            met = np.bincount(row[likely(hashes, repeated.value)], minlength=len(batch))
            yield pa.record_batch([batch.column("doc_id").take(pa.array(np.flatnonzero(
                met >= 1 + least_overlap(size) // EXTRA)))], names=["doc_id"])

    passed = _sized_bitmap(prefixes.mapInArrow(screen, "doc_id long").select(
        F.xxhash64("doc_id").alias("gram")).checkpoint())

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (b.take(pa.array(likely(b.column("key").to_numpy().view(np.uint64), passed.value))) for b in batches)
        for batch in slices(chosen):
            tokens, at = token_sets(batch.column("text"))
            sets = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(tokens.view(np.int64)))
            yield pa.record_batch([batch.column("doc_id"), *_digests(tokens, at), sets],
                                  names=["doc_id", "x", "y", "tokens"])

    return documents.withColumn("key", F.xxhash64("doc_id")).mapInArrow(
        keep, "doc_id long, x long, y long, tokens array<long>").where("size(tokens) > 0").groupBy("x", "y").agg(
        F.min("doc_id").alias("node"), F.first("tokens").alias("tokens")).select(
        "node", F.size("tokens").cast("long").alias("size"), "tokens")


def _similar(shared: Column, a: Column, b: Column) -> Column:
    return OF * shared >= SHARE * (a + b - shared)


def _near(a: Column, b: Column) -> Column:
    """Whether sets of these sizes can be similar at all."""
    return OF * F.least(a, b) >= SHARE * F.greatest(a, b)


def rare_first(sets: DataFrame) -> DataFrame:
    """Prefixes of the sets in order of frequency: node, size, prefix (its tokens that other sets
    hold, too), end (its last token in that order) and rest (how many tokens follow it)."""
    rows = sets.select("node", F.explode("tokens").alias("gram"))
    uses = rows.groupBy("gram").agg(F.count("*").alias("uses")).where("uses > 1")
    ordered = rows.join(uses, "gram").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("uses", "gram"))).alias("common"))
    needed = F.ceil(F.col("size") * SHARE / OF)
    # Tokens of one set alone come first; the shortest prefix goes on from there.
    shortest = F.size("common") - needed + 1
    cost = F.aggregate(F.slice("common", F.lit(1), shortest.cast("int")), F.lit(0).cast("long"), lambda a, t: a + t["uses"] - 1)
    longer = F.least(F.floor(F.log2(1 + cost / COST)), needed - 1)
    return sets.select("node", "size").join(ordered, "node").where(shortest >= 1).withColumn(
        "start", F.slice("common", F.lit(1), (shortest + longer).cast("int"))).select(
        "node", "size", F.col("start.gram").alias("prefix"), F.element_at("start", -1).alias("end"),
        (F.size("common") - F.size("start")).alias("rest"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Numbers of tokens that each two of the sets share."""
    out = np.zeros((len(sets), len(sets)), np.float32)
    _, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = (np.cumsum(uses > 1) - 1)[code]
    row, column = row[uses[code] > 1], column[uses[code] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        out += held @ held.T
    return out


def block_candidates(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs of a block, from different components, that pass the bound of their prefixes."""
    component, node = block["component"].to_numpy(), block["node"].to_numpy()
    size, rest = block["size"].to_numpy(), block["rest"].to_numpy()
    place = block[["uses", "last"]].apply(tuple, axis=1).rank(method="dense").to_numpy()
    bound = _overlaps(block["prefix"].tolist()) + np.where(place[:, None] <= place, rest[:, None], rest)
    both = size[:, None] + size
    near = OF * np.minimum(size[:, None], size) >= SHARE * np.maximum(size[:, None], size)
    a, b = np.nonzero((component[:, None] != component) & (node[:, None] < node) & near & (OF * bound >= SHARE * (both - bound)))
    return pd.DataFrame({"a": node[a], "b": node[b]})


def _promising(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that pass the bound of their prefixes."""
    def side(name: str) -> DataFrame:
        return prefixes.select(F.col("node").alias(name), F.struct("size", "prefix", "end", "rest").alias(f"of_{name}"))

    bound = F.size(F.array_intersect("of_a.prefix", "of_b.prefix")) + F.when(
        F.col("of_a.end") <= F.col("of_b.end"), F.col("of_a.rest")).otherwise(F.col("of_b.rest"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        _similar(bound, F.col("of_a.size"), F.col("of_b.size"))).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar."""
    return pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("s")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("tokens").alias("t")), "b").where(
        _similar(F.size(F.array_intersect("s", "t")), F.size("s"), F.size("t"))).select("a", "b")


def similar_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between sets; whatever two similar sets there are, links connect them."""
    prefixes = rare_first(sets).checkpoint()
    lists = prefixes.select("node", "size", F.explode("prefix").alias("gram"))
    first = lists.groupBy("gram").agg(F.min(F.struct("node", "size")).alias("f"))
    pairs = lists.join(first, "gram").where(F.col("node") != F.col("f.node")).where(
        _near(F.col("size"), F.col("f.size"))).select(F.col("node").alias("a"), F.col("f.node").alias("b")).distinct()
    links = _linked(_promising(pairs, prefixes), sets).checkpoint()

    # Only lists that still hold several components matter now.
    members = prefixes.join(connected_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lists = members.select("node", "size", "component", F.explode("prefix").alias("gram"))
    several = lists.groupBy("gram").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("length")).where(
        "low <> high").select("gram", "length")
    lists = lists.join(several, "gram").checkpoint()

    # Short lists: each pair by itself.  Long ones: blocks of bounded size, each with each.
    short = lists.where(F.col("length") <= SHORT)
    pairs = short.select("gram", F.col("node").alias("a"), F.col("component").alias("c"), F.col("size").alias("m")).join(
        short.select("gram", F.col("node").alias("b"), F.col("component").alias("d"), F.col("size").alias("n")), "gram").where(
        "a < b and c <> d").where(_near(F.col("m"), F.col("n"))).select("a", "b").distinct()
    cuts = F.ceil(F.col("length") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int")
    blocks = lists.where(F.col("length") > SHORT).withColumn("cuts", cuts).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))).select(
        "node", "gram", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    more = blocks.join(members.select("node", "size", "component", "prefix", "rest", "end.uses", F.col("end.gram").alias("last")),
                       "node").groupBy("gram", "i", "j").applyInPandas(block_candidates, "a long, b long")
    return links.unionByName(_linked(_promising(pairs, prefixes).unionByName(more).distinct(), sets))


def group_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reached over links) of every document.

    Null and empty texts have no tokens and stay alone.  Rows without an id are left out;
    repeated rows give repeated results; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    use_checkpoints(spark)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(
        "doc_id is not null")
    path = warehouse_root(spark, "similar_documents")
    measure_sets(texts).write.parquet(f"{path}/measured")
    measured = spark.read.parquet(f"{path}/measured")
    possible_members(texts, measured).write.parquet(f"{path}/sets")
    components = connected_components(similar_links(spark.read.parquet(f"{path}/sets")))
    equal = measured.where("size > 0").groupBy("x", "y").agg(F.min("doc_id").alias("node"))
    return measured.select("doc_id", "size", "x", "y").join(equal, ["x", "y"], "left").join(components, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.coalesce(
            "component", "node")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return group_documents(read_table(spark, source_dir, "documents"))
