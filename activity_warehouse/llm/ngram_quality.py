"""Quality rules: counts of repetition and symbols, and perplexity under an n-gram model.

The model is an interpolated modified Kneser-Ney model of characters, one for each language,
with n-grams that reach across words, so that it knows how words follow each other, too.
Spark counts every n-gram of every document and works out its probability; no n-gram is left
out, however large the table or rare the language.  N-grams that only one text holds count as
not seen: otherwise noise would vouch for itself.

Each language has a lower band, which endless repetition falls below, and an upper one, which
noise exceeds; both follow from the perplexities in that language.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import warehouse_root
from .cluster import read_table, ship_package
from .words import ngrams, slices, utf8_bytes, words

#: Characters of an n-gram, 16 bits each in its key, the last one lowest.
ORDER = 4
WINDOW = 5
LEAST_WORDS, MOST_REPEATED = 10, 20
#: Distance of the bands from the median log perplexity, in widths of the tail on that side: from
#: the median to the 5th or 95th percentile, and ``LEAST_TAIL`` at least, as texts can be much alike.
LOWER, UPPER = 10.0, 10.0
LEAST_TAIL = 0.03
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BLANK = " \t\n\v\f\r"


def text_ngrams(texts: pa.Array, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct n-grams of some texts in groups: sorted n-grams; and for each n-gram and text
    that holds it: which n-gram, which text, and uses.  White space counts as one blank."""
    own = pc.fill_null(texts.take(pa.array(rows)), "")
    data, _ = utf8_bytes(own)
    # Characters count modulo 2**16.
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32) & 0xFFFF
    text = np.repeat(np.arange(len(rows)), pc.utf8_length(own).to_numpy(zero_copy_only=False))
    blank = np.isin(np.arange(1 << 16), list(_BLANK.encode()))[codes]
    after = np.ones(len(codes), bool)
    after[1:] = blank[:-1] | (text[1:] != text[:-1])
    codes, text = np.where(blank, 32, codes)[~(blank & after)], text[~(blank & after)]
    if not len(codes):
        return
    used = np.zeros(1 << 16, bool)
    used[codes] = used[32] = True
    letters = np.flatnonzero(used).astype(np.uint64)
    bits, text_bits = max(len(letters) - 1, 1).bit_length(), (len(rows) - 1).bit_length()
    if ORDER * bits + text_bits > 64:
        yield from text_ngrams(texts, rows[:len(rows) // 2])
        yield from text_ngrams(texts, rows[len(rows) // 2:])
        return
    # One sort brings equal n-grams together, and those of one text inside them.
    short = (np.cumsum(used) - 1).astype(np.uint64)
    codes, keys = short[codes], np.zeros(len(codes), np.uint64)
    for k in range(ORDER):
        before = np.full(len(codes), short[32])
        before[k:] = np.where(text[k:] == text[:len(text) - k], codes[:len(codes) - k], short[32])
        keys |= before << np.uint64(bits * k)
    keys = np.sort(keys << np.uint64(text_bits) | text.astype(np.uint64))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    uses = np.diff(np.append(first, len(keys)))
    grams, text = keys[first] >> np.uint64(text_bits), keys[first] & np.uint64((1 << text_bits) - 1)
    new = np.concatenate([[True], grams[1:] != grams[:-1]])
    values, mask = np.zeros(int(new.sum()), np.uint64), np.uint64((1 << bits) - 1)
    for k in range(ORDER):
        values |= letters[grams[new] >> np.uint64(bits * k) & mask] << np.uint64(16 * k)
    yield values, np.cumsum(new) - 1, rows[text.astype(np.int64)], uses


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    languages = np.array(batch.column("lang").fill_null("").to_pylist(), object)
    for language in sorted(set(languages)):
        yield language, np.flatnonzero(languages == language)


def count_ngrams(documents: DataFrame) -> DataFrame:
    """lang, gram and uses of all n-grams of the model's order, and the least and greatest hash
    (low, high) of the texts that hold each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes = batch.column("hash").to_numpy()
            for language, rows in _by_language(batch):
                for grams, which, text, uses in text_ngrams(batch.column("text"), rows):
                    first = np.flatnonzero(np.diff(which, prepend=-1))
                    yield pa.record_batch([
                        pa.array([language] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                        pa.array(np.add.reduceat(uses, first)), pa.array(np.minimum.reduceat(hashes[text], first)),
                        pa.array(np.maximum.reduceat(hashes[text], first))], names=["lang", "gram", "uses", "low", "high"])

    return documents.select("lang", "text", F.xxhash64("text").alias("hash")).mapInArrow(
        count, "lang string, gram long, uses long, low long, high long").groupBy("lang", "gram").agg(
        F.sum("uses").alias("uses"), F.min("low").alias("low"), F.max("high").alias("high"))


def _left(uses: Column) -> Column:
    """Uses less the discount for n-grams seen once, twice or more often, from columns n1 to n4."""
    n1, n2, n3, n4 = (F.greatest(F.col(f"n{k}"), F.lit(1)) for k in range(1, 5))
    y = n1 / (n1 + 2 * n2)

    def within(x: Column, most: float) -> Column:
        return F.least(F.greatest(x, F.lit(0.1)), F.lit(most))

    return uses - F.when(uses == 0, 0.0).when(uses == 1, within(1 - 2 * y * n2 / n1, 0.9)).when(
        uses == 2, within(2 - 3 * y * n3 / n2, 1.8)).otherwise(within(3 - 4 * y * n4 / n3, 2.7))


def probabilities(counts: DataFrame) -> DataFrame:
    """lang, gram and p, the probability of each n-gram's last character after those before it.

    Orders below the highest count the different characters that come before an n-gram, not its uses.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy("lang", F.col("gram").bitwiseAND((1 << 16 * order) - 1).alias("gram")).agg(
            F.count("*").alias("uses"), F.min("low").alias("low"), F.max("high").alias("high")))
    model = None
    for order, level in enumerate(reversed(levels), 1):
        rare = level.groupBy("lang").agg(F.count("*").alias("size"), *(
            F.count_if(F.col("uses") == k).alias(f"n{k}") for k in range(1, 5)))
        context = Window.partitionBy("lang", F.shiftrightunsigned("gram", 16))
        seen = F.when(F.col("low") < F.col("high"), F.col("uses")).otherwise(0)
        level = level.withColumn("seen", seen).join(F.broadcast(rare), "lang").withColumn("left", _left(F.col("seen")))
        level = level.withColumns({"total": F.sum("seen").over(context), "all_left": F.sum("left").over(context)})
        if model is None:
            level = level.withColumn("below", 1 / (F.col("size") + 1))
        else:
            level = level.withColumn("short", F.col("gram").bitwiseAND((1 << 16 * (order - 1)) - 1)).join(
                model.select("lang", F.col("gram").alias("short"), F.col("p").alias("below")), ["lang", "short"])
        model = level.select("lang", "gram", F.when(F.col("total") > 0, (
            F.col("left") + (F.col("total") - F.col("all_left")) * F.col("below")) / F.col("total")).otherwise(
            F.col("below")).alias("p"))
    return model


def train(documents: DataFrame) -> tuple[str, dict[str, tuple[int, int]]]:
    """Send a model for each language (null: "") to the executors' disks, as one file of sorted
    n-grams and one of their log probabilities; return their name and each language's range."""
    spark = documents.sparkSession
    path = warehouse_root(spark, "ngram_counts")
    count_ngrams(documents).write.parquet(f"{path}/counts")
    probabilities(spark.read.parquet(f"{path}/counts")).write.parquet(f"{path}/model")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), language))
                yield pa.RecordBatch.from_pylist([{
                    "lang": language, "grams": own.column("gram").to_numpy().tobytes(),
                    "logs": np.log(own.column("p").to_numpy()).astype(np.float32).tobytes()}])

    # Characters below 2**15 come first in the order of signed keys, as in the files.
    packed = spark.read.parquet(f"{path}/model").orderBy("lang", "gram").mapInArrow(
        pack, "lang string, grams binary, logs binary")
    folder, ranges, size = Path(tempfile.mkdtemp(prefix="activity-warehouse-ngrams-")), {}, 0
    with open(folder / f"{folder.name}.grams", "wb") as grams, open(folder / f"{folder.name}.logs", "wb") as logs:
        for row in packed.toLocalIterator():
            grams.write(row.grams)
            logs.write(row.logs)
            start, size = size, size + len(row.logs) // 4
            ranges[row.lang] = (ranges.get(row.lang, (start,))[0], size)
    for kind in ("grams", "logs"):
        spark.sparkContext.addFile(str(folder / f"{folder.name}.{kind}"))
    return folder.name, ranges


def _per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[at])


def base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    data, at = utf8_bytes(texts)
    found = words(texts, any_case=False)
    blank = np.isin(data, list(_BLANK.encode()))
    windows, first = ngrams(found, WINDOW)
    order = np.lexsort((windows, found.rows[first]))
    same = (windows[order][1:] == windows[order][:-1]) & (found.rows[first][order][1:] == found.rows[first][order][:-1])
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    change = np.zeros(len(found.rows) + 1, int)
    change[first[repeated]] += 1
    change[first[repeated] + WINDOW] -= 1
    lines = ([x for x in (t or "").split("\n") if x.strip(_BLANK)] for t in texts.to_pylist())
    return {"n_words": np.bincount(found.rows, minlength=len(texts)),
            "word_chars": _per_text(~blank & (data & 0xC0 != 0x80), at),
            "n_symbols": _per_text(_SYMBOLS[data], at),
            "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
            "n_repeat_words": np.bincount(found.rows[np.cumsum(change)[:-1] > 0], minlength=len(texts))}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(documents: DataFrame, name: str, ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """doc_id, lang, the base counts, and perplexity (natural logarithm, null without words)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sums, letters = np.zeros(len(batch)), np.zeros(len(batch))
            for language, rows in _by_language(batch):
                for grams, which, text, uses in text_ngrams(batch.column("text"), rows):
                    start, end = ranges[language]
                    known, logs = (np.memmap(SparkFiles.get(f"{name}.{kind}"), t, "r")[start:end] for kind, t in (
                        ("grams", np.int64), ("logs", np.float32)))
                    sums += np.bincount(text, logs[np.searchsorted(known, grams.view(np.int64))][which] * uses, len(batch))
                    letters += np.bincount(text, uses, len(batch))
            counts = base_counts(batch.column("text"))
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("lang").fill_null(""), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS),
                pa.array(-sums / np.maximum(letters, 1), mask=letters == 0)], names=["doc_id", "lang", *COUNTS, "perplexity"])

    return documents.select("doc_id", "lang", "text").mapInArrow(
        score, "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", perplexity double")


def judge(documents: DataFrame, lower: float = LOWER, upper: float = UPPER) -> DataFrame:
    """Counts, perplexity, base_failed and kept for every document (doc_id, lang, text).

    Null and empty texts have no words and fail the base rules.  A null language has a model
    and bands of its own.  Repeated rows and null ids stay; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text")
    path = warehouse_root(documents.sparkSession, "ngram_quality")
    measure(documents, *train(documents)).write.parquet(path)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = documents.sparkSession.read.parquet(path).withColumn("base_failed", failed)
    low, middle, high = (F.col("q")[k] for k in range(3))
    bands = measured.where(~failed).groupBy("lang").agg(
        F.percentile_approx("perplexity", [0.05, 0.5, 0.95], 10000).alias("q")).select(
        "lang", (middle - lower * F.greatest(middle - low, F.lit(LEAST_TAIL))).alias("low"),
        (middle + upper * F.greatest(high - middle, F.lit(LEAST_TAIL))).alias("high"))
    return measured.join(bands, "lang", "left").select(
        "doc_id", *COUNTS, "base_failed",
        (~F.col("base_failed") & F.col("perplexity").between(F.col("low"), F.col("high"))).alias("kept"), "perplexity")


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the quality rules to every document."""
    return judge(read_table(spark, source_dir, "documents"))
