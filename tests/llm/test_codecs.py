"""Token-id files and piece encoding against the tokenizer libraries, and exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from activity_warehouse.llm import packed_ids, piece_codec

# Invented texts: odd spacing, controls, other scripts, repeats, and one very long text.
TEXTS = [None, "", " ", "a  b   c", "The cat. The CAT, the cat's 42!!", "x\n\n y \t z", "é ▁▁ ß 😀", "a\x1cb",
         "<|endoftext|> then <|ENDOFTEXT|>", " " * 70 + "end", "same", "same", "word " * 30000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "extra", i) for i, t in enumerate(TEXTS)] + [(None, "no id", None, 0), (3, "again", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, start int").repartition(3)


@pytest.mark.parametrize("top", [2, 900, 49408, 2**31, 2**59])
@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_packing_round_trip(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint64)
    ids[::3] //= np.uint64(50)
    packed, blocks = packed_ids.pack(ids)
    assert (packed_ids.unpack(packed, blocks, n) == ids).all()


def test_ids_too_wide_are_refused():
    with pytest.raises(ValueError):
        packed_ids.pack(np.array([1 << 60], np.uint64))


def test_files_hold_the_library_ids_in_order(spark, documents, tokenizers, scratch):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers, "word_bpe_49k.json")
    packed_ids.write_token_files(documents, scratch + "/ids", file, end_id=2)
    got = [tuple(r) for r in packed_ids.read_token_files(spark, scratch + "/ids").orderBy("start").collect()]
    model, at, want = Tokenizer.from_file(file), 0, []
    rows = sorted(((r.doc_id, r.text) for r in documents.collect()),
                  key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1]))
    for doc, text in rows:
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((doc, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert got == want


def test_letters_with_marks_are_encoded_once(monkeypatch, tokenizers):
    """The slow way through the whole tokenizer is for other words, and for each run of marks once."""
    from tokenizers import Tokenizer

    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer, self.model, self.seen = tokenizer, tokenizer.model, []

        def encode_batch_fast(self, texts, **options):
            self.seen += texts
            return self.tokenizer.encode_batch_fast(texts, **options)

    model = Counted(Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json")))
    monkeypatch.setattr(packed_ids, "_loaded", lambda _: (model, ["<|endoftext|>"], {}, {}))
    # Made up: marks after letters, letters that change in lower case or NFC, suffixes, an inner control token.
    texts = ["tree!! Tree### \u00c9t\u00e9!! \u00e9t\u00e9###", "e\u0301!! \u0130, \u03a3\u03a3. it's!! a1!!", None, "x<|ENDOFTEXT|>!!", "!!"]
    got = packed_ids.encode_texts(pa.array(texts), b"", end_id=2)
    assert [ids.tolist() for ids in got] == [
        model.tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert sorted(model.seen) == sorted(["", "!!", "###", "a1!!", "e\u0301!!", "it's!!", "\u0130,", "\u03a3\u03a3.", texts[3]])


def test_pieces_match_the_library(documents, tokenizers):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    rows = piece_codec.encode_documents(documents, file).collect()
    assert len(rows) == documents.count()
    texts = {(r.doc_id, library.decode(library.encode(r.text or ""))): r.text or "" for r in documents.collect()}
    for row in rows:
        ids = library.encode(texts[row.doc_id, row.decoded]) + [library.eos_id()]
        assert (row.ids, row.n_tokens) == (" ".join(map(str, ids)), len(ids))


def test_empty_table(spark, documents, tokenizers, scratch):
    none = documents.limit(0)
    packed_ids.write_token_files(none, scratch + "/none", os.path.join(tokenizers, "word_bpe_49k.json"), 2)
    assert packed_ids.read_token_files(spark, scratch + "/none").count() == 0
    assert piece_codec.encode_documents(none, os.path.join(tokenizers, "piece_bpe_32k.model")).count() == 0
