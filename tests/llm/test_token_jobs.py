"""Tokenised outputs against the tokenizer libraries themselves, on small made-up rows."""

import base64
import hashlib
import math
import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from supportlake.llm import byte_bpe, packing, token_files
from supportlake.llm.tokens import WordTokenizer, vocabulary

TEXTS = ["Hello  World, it's fine.", "", None, "a\x1cb\x1fc", "ΟΔΟΣ İstanbul ｆｕｌｌ éx", "  \n\t ", "tab\tnew\nline 123 45",
         "don't <|endoftext|> stop", "Loud!!! ($5) a.b, x's' \u00dcn\u00ef. \u0149 \u0132 \u01c4 \ufb01ne \u0130\u0131 Stra\u00dfe's", "word " * 5000, "word " * 5000, "x" * 3000, "   many   spaces\n\n\n end  ", "​zero​ width\xa0nb"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "twice") for i, text in enumerate(TEXTS)] + [(3, TEXTS[3], "twice"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)


def library_ids(text):
    tokenizer = Tokenizer.from_str(vocabulary("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return np.asarray(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


def test_word_tokenizer_equals_the_library():
    tokenizer = WordTokenizer(vocabulary("word_bpe_49k.json"))
    for _ in range(2):
        for text, ids in zip(TEXTS, tokenizer.encode(pa.array(TEXTS)), strict=True):
            assert ids.tolist() == library_ids(text).tolist()


def test_best_fit_leaves_no_two_mergeable_bins():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins, offsets = packing.best_fit(lengths, 100)
    fills = np.bincount(bins, lengths)
    assert fills.max() <= 100 and np.sort(fills)[:2].sum() > 100
    assert len(fills) <= math.ceil(lengths.sum() / 100 * 1.03)
    for b in range(len(fills)):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert offsets[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]]


@pytest.mark.parametrize("per_shard,fan_in", [(10_000, 32), (20, 2), (7, 3)])
def test_packing_is_gapless_and_complete(spark, per_shard, fan_in):
    rng = np.random.default_rng(2)
    lengths = np.concatenate((rng.integers(1, 101, 300), np.full(100, 60), [100, 100, 1]))
    rows = spark.createDataFrame(pd.DataFrame({"length": lengths, "offset_was": 5}))
    out = packing.pack(rows, 100, pieces_per_shard=per_shard, fan_in=fan_in).toPandas()
    assert sorted(out.length) == sorted(lengths)
    for _, part in out.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= 100
    fills = np.sort(out.groupby("sequence_id").length.sum())
    assert fills[:2].sum() > 100


def test_packed_pieces_of_documents(spark, docs):
    out = packing.pack(packing.token_pieces(docs, vocabulary("word_bpe_49k.json"), capacity=512), 512).toPandas()
    assert len(out[out.doc_id == 3]) == 2 and out.doc_id.isna().sum() == 1
    for doc, text in enumerate(TEXTS):
        ids = np.append(library_ids(text), np.uint32(1)).astype("<u4")
        own = out[out.doc_id == doc].drop_duplicates("piece").sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[:-1] == 512).all()
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    empty = packing.pack(packing.token_pieces(docs.limit(0), vocabulary("word_bpe_49k.json")))
    assert empty.count() == 0


def test_wavelet_matrix_lookups():
    ids = np.random.default_rng(3).integers(0, 50_000, 3001).astype("<u4")
    ids[::7] = 9
    matrix = token_files.WaveletMatrix.from_bytes(token_files.WaveletMatrix.build(ids).to_bytes())
    assert matrix.decode().tolist() == ids.tolist()
    assert [matrix.access(i) for i in (0, 7, 1234, 3000)] == ids[[0, 7, 1234, 3000]].tolist()
    assert matrix.count(9) == (ids == 9).sum() and matrix.count(9, 100, 900) == (ids[100:900] == 9).sum()
    assert matrix.places(9).tolist() == np.flatnonzero(ids == 9).tolist()
    assert matrix.count(70_000) == 0 and matrix.places(49_999_999).tolist() == []


def test_token_files_keep_document_order(spark, docs, tmp_path):
    path = token_files.write_token_files(docs, vocabulary("word_bpe_49k.json"), path=str(tmp_path / "files"),
                                         shard_tokens=1000)
    out = token_files.read_token_files(spark, path).toPandas().sort_values("start")
    assert out.start.tolist() == [0, *out.n_tokens.cumsum()[:-1]]
    assert math.isnan(out.doc_id.iloc[0]) and out.doc_id[1:].is_monotonic_increasing
    for doc, size, crc in out[["doc_id", "n_tokens", "ids_crc32"]].dropna().itertuples(index=False):
        ids = np.append(library_ids(TEXTS[int(doc)]), np.uint32(2)).astype("<u4")
        assert (size, crc) == (len(ids), zlib.crc32(ids.tobytes()))
    none = token_files.write_token_files(docs.limit(0), vocabulary("word_bpe_49k.json"), path=str(tmp_path / "none"))
    assert token_files.read_token_files(spark, none).count() == 0


def test_byte_bpe_equals_the_library(spark, docs):
    ranks_text = vocabulary("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks_text.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks_text), ranks_text).toPandas().drop_duplicates("doc_id")
    assert len(out) == len(TEXTS) + 1
    for doc, size, ids_sum, text_sum in out.dropna().itertuples(index=False):
        text = TEXTS[int(doc)] or ""
        ids = np.asarray(library.encode_ordinary(text), "<u4")
        assert size == len(ids) and ids_sum == hashlib.sha256(ids.tobytes()).hexdigest()
        assert text_sum == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("window,overlap", [(20, 4), (50, 10), (7, 1)])
def test_windows_are_stitched_where_boundaries_meet(window, overlap):
    bpe = byte_bpe.ByteBpe(vocabulary("byte_bpe_50k.tiktoken"))
    texts = [text for text in TEXTS if text] + ["a" * 200, " " * 90 + "b", "it's we'll 12 \n\n x" * 30, "!?" * 70 + "'s"]
    for text in texts:
        text = text[:3000]
        assert bpe.pieces(text, window, overlap) == bpe.pieces(text, 10**9)


def test_vocabulary_folder_is_a_parameter():
    assert vocabulary("byte_bpe_50k.tiktoken", os.environ["TOKENIZER_DIR"])
