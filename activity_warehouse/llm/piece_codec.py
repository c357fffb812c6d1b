"""SentencePiece BPE encoding by a table of last pieces, and decoding.

Each prefix of a text has one encoding, so it has one last piece.  An automaton finds
the pieces that end at each character; the one whose neighbour before it (the last
piece of the shorter prefix) could not have merged with it is that prefix's last piece.
Walking back from the end of the text through the table gives the ids.

Spaces start a new piece in such vocabularies, so texts are cut into chunks there, each
distinct chunk is encoded once, and all new chunks of a batch advance together, a
character at a time, as arrays.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .cluster import read_table, ship_package
from .words import slices

SPACE = "▁"
#: Chunks kept between batches, and text encoded at a time: together they bound a worker's memory.
CACHED_CHUNKS = 250_000
BATCH_BYTES = 1 << 20
NONE = -1


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback, identity
    normalisation and a space put before the text, as its library does it."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.byte_ids = {int(library.id_to_piece(i)[3:5], 16): i for i in range(size) if library.is_byte(i)}
        self.byte_of = {i: b for b, i in self.byte_ids.items()}
        names = {library.id_to_piece(i): i for i in range(size)
                 if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        self.text_of = {i: p for p, i in names.items()}
        # Merges run by score, then from the left.  Pieces of spaces alone merge last of all.
        self.scores = {i: library.get_score(i) for i in names.values()}
        self.names = {p: i for p, i in names.items() if len(p) == 1 or p.strip(SPACE)}
        self.space_names = {p: i for p, i in names.items() if not p.strip(SPACE)}
        order = sorted(self.names.values(), key=lambda i: (-self.scores[i], i))
        self.rank = np.full(size + 1, np.iinfo(np.int64).max // 2)
        self.rank[order] = np.arange(len(order))
        self.unknown = size  # stands for any character outside the vocabulary; never merges

        self.pairs, self.merged = self._pairs(size + 1)
        self.left, self.right = self._spines(size + 1)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.names.items():
            if self.left[i, 0] != NONE:
                self.automaton.add_word(piece, len(piece) << 32 | i)
        self.automaton.make_automaton()
        self.seen_pairs = np.full(1 << 20, NONE, np.int64)
        self.seen_fits = np.zeros(1 << 20, bool)
        self.known: dict[str, str] = {}
        self.decoded: dict[str, str] = {}

    def _pairs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of pieces that together spell a piece, as sorted keys, with that piece."""
        found = sorted((self.names[p[:k]] * size + self.names[p[k:]], i) for p, i in self.names.items()
                       for k in range(1, len(p)) if p[:k] in self.names and p[k:] in self.names)
        return tuple(np.array(x, np.int64) for x in zip(*found))

    def merge(self, text: str, names: dict[str, int]) -> tuple[list[str], list[tuple[str, int]]]:
        """Merge the characters of a short text: what is left, and each merge with its place."""
        parts, made = list(text), []
        while True:
            best = min(((-self.scores[names[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in names), default=None)
            if best is None:
                return parts, made
            k = best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            made.append((parts[k], sum(map(len, parts[:k]))))

    def _spines(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that stand at the left and at the right edge of each piece while it forms,
        from the character up to itself.  Empty for pieces that merging never forms."""
        longest = max(map(len, self.names)) + 1
        left, right = np.full((size, longest), NONE), np.full((size, longest), NONE)
        left[self.unknown, 0] = right[self.unknown, 0] = self.unknown
        for piece, i in self.names.items():
            parts, made = self.merge(piece, self.names)
            if len(parts) > 1:
                continue
            for spine, edge, own in ((left, piece[0], [p for p, at in made if at == 0]),
                                     (right, piece[-1], [p for p, at in made if at + len(p) == len(piece)])):
                ids = [self.names[p] for p in (edge, *own)]
                spine[i, :len(ids)] = ids
        return left, right

    def fits(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether pieces can stand side by side: no merge across their border comes first
        while both form."""
        keys = before * len(self.rank) + after
        slot = (keys * 0x9E3779B97F4A7C1 >> 20) & (len(self.seen_pairs) - 1)
        new = np.flatnonzero(self.seen_pairs[slot] != keys)
        out = self.seen_fits[slot]
        if len(new):
            distinct, back = np.unique(keys[new], return_inverse=True)
            answer = self._fits(*np.divmod(distinct, len(self.rank)))
            out[new] = answer[back]
            at = (distinct * 0x9E3779B97F4A7C1 >> 20) & (len(self.seen_pairs) - 1)
            last = np.unique(at[::-1], return_index=True)[1]
            keep = len(at) - 1 - last
            self.seen_pairs[at[keep]], self.seen_fits[at[keep]] = distinct[keep], answer[keep]
        return out

    def _fits(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        out = np.ones(len(before), bool)
        live, i, j = np.arange(len(before)), np.zeros(len(before), int), np.zeros(len(before), int)
        while len(live):
            a, b = before[live], after[live]
            x, y = self.right[a, i], self.left[b, j]
            up_x, up_y = self.right[a, i + 1], self.left[b, j + 1]
            never = self.rank[self.unknown]
            rank_x = np.where(up_x == NONE, never, self.rank[up_x])
            rank_y = np.where(up_y == NONE, never, self.rank[up_y])
            key = x * len(self.rank) + y
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            across = np.where(self.pairs[at] == key, self.rank[self.merged[at]], never + 1)
            merges = (across < rank_x) & (across <= rank_y)
            out[live[merges]] = False
            first = rank_x <= rank_y  # equal merges run from the left
            more = ~merges & ((up_x != NONE) | (up_y != NONE))
            live, i, j = live[more], (i + first)[more], (j + ~first)[more]
        return out

    def pieces(self, chunks: list[str]) -> list[list[int]]:
        """Ids of each chunk, none of which holds two spaces side by side."""
        ends = np.cumsum([len(c) for c in chunks])
        starts = np.concatenate([[0], ends[:-1]]).astype(int)
        text = "".join(chunks)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        strange = np.ones(len(text), bool)
        strange[found[found[:, 1] >> 32 == 1, 0]] = False
        strange = np.flatnonzero(strange)
        end = np.concatenate([found[:, 0], strange])
        n, piece = np.divmod(np.concatenate([found[:, 1], np.full(len(strange), 1 << 32 | self.unknown)]), 1 << 32)
        place = end - starts[np.searchsorted(ends, end, side="right")] + 1
        order = np.argsort(place, kind="stable")
        order = order[n[order] <= place[order]]
        levels = np.flatnonzero(np.diff(place[order])) + 1
        last = np.full(len(text), NONE)
        for own in np.split(order, levels):  # all matches that end at the same place of their chunks
            alone = n[own] == place[own]
            last[end[own[alone]]] = piece[own[alone]]
            own = own[~alone]
            own = own[self.fits(last[end[own] - n[own]], piece[own])]
            last[end[own]] = piece[own]
        return self._back(text, last, starts, ends)

    def _back(self, text: str, last: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[list[int]]:
        pieces, out = last.tolist(), []
        for start, end in zip(starts.tolist(), ends.tolist()):
            ids = []
            while end > start:
                piece = pieces[end - 1]
                if piece == self.unknown:
                    ids.extend(self.byte_ids[b] for b in reversed(text[end - 1].encode()))
                    end -= 1
                else:
                    ids.append(piece)
                    end -= len(self.text_of[piece])
            out.append(ids[::-1])
        return out

    def spaces(self, n: int) -> list[int]:
        """Ids of a run of spaces, which merge from the left: the longest pieces come first."""
        longest = max(map(len, self.space_names))
        whole = max(0, n // longest - 1)
        parts = self.merge(SPACE * (n - whole * longest), self.space_names)[0]
        return [self.space_names[p] for p in (SPACE * longest,) * whole + tuple(parts)]

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks not met before, and keep their ids as text and their decoded text."""
        bare = [c.lstrip(SPACE) for c in chunks]
        runs = [len(c) - len(b) for c, b in zip(chunks, bare)]
        encoded = self.pieces([SPACE * min(run, 1) + b for run, b in zip(runs, bare)])
        for chunk, run, ids in zip(chunks, runs, encoded):
            if run > 1:  # spaces that the word leaves merge with each other
                left = ids[0] == self.space_names[SPACE]
                ids = self.spaces(run - 1 + left) + ids[left:]
            self.known[chunk], self.decoded[chunk] = " ".join(map(str, ids)), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, before the space put in front of a text is taken off again."""
        out = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.text_of[i].encode() for i in ids)
        return out.decode(errors="replace").replace(SPACE, " ")

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text: its ids in decimal joined by spaces, and their decoded text."""
        if len(self.known) > CACHED_CHUNKS:
            self.known.clear()
            self.decoded.clear()
        split = [_CHUNK.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.learn(list(set().union(*split) - self.known.keys()))
        for chunks in split:
            yield (" ".join(map(self.known.__getitem__, chunks)),
                   "".join(map(self.decoded.__getitem__, chunks))[1:])


#: Pieces never hold a space after another character, nor a line break beside one.
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


@cache
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_documents(documents: DataFrame, model_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Encode every document, with the end id after its text, and decode it again.

    Returns doc_id, ids (decimal, joined by spaces), n_tokens and decoded, for every row,
    in any order.  A null text counts as empty: it has the end id alone.  Repeated rows
    and null ids stay; other columns are ignored.
    """
    from sentencepiece import SentencePieceProcessor

    ship_package(documents.sparkSession)
    with open(model_file, "rb") as f:
        content = f.read()
    model = documents.sparkSession.sparkContext.broadcast(content)
    end = SentencePieceProcessor(model_proto=content).eos_id()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in slices(batches, size=BATCH_BYTES):
            found = list(codec.encode([t or "" for t in batch.column("text").to_pylist()]))
            ids = [f"{ids} {end}".lstrip() for ids, _ in found]
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(ids, pa.string()),
                pa.array([i.count(" ") + 1 for i in ids], pa.int64()),
                pa.array([text for _, text in found], pa.string())],
                names=["doc_id", "ids", "n_tokens", "decoded"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, ids string, n_tokens long, decoded string")


def default_model() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_digests(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = encode_documents(read_table(spark, source_dir, "documents"), model_file or default_model())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
