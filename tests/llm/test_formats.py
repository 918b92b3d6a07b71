"""Exact round trips: token files, sentence pieces and the web archive."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest

from shoplake.llm import pieces, token_files, warc
from shoplake.session import new_run_dir

ODD = [None, "", " ", "  two  spaces ", "one\n\ntwo\t three  four   five", "中文 café \U0001f600!", "x" * 70_000, "a" * 63 + "é" * 40, "▁ mark", "tab\tend ", "<|endoftext|> end",
       "thin Roush", "https://example.com/" + "internationalization-of-things/" * 9, "今天天气很好我们去公园散步" * 12]


def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    words = ["the", "of", "shed", "ringing", "under,", "stone.", "été", "1999", "(x)"]
    rows = [(i * 7 % 101, " ".join(rng.choice(words) for _ in range(rng.randint(1, 700)))) for i in range(100)]
    return [*rows, *((200 + i, t) for i, t in enumerate(ODD)), (5, "same number"), (5, "same number"), (None, "no number")]


def by_id(row: tuple) -> tuple:
    return -1 if row[0] is None else row[0], row[1]


@pytest.fixture(scope="module")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])


def test_token_files(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    rows = texts()
    definition = (tokenizer_dir / "byte_bpe_50k.json").read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    path = new_run_dir(spark, "test-tokens")
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), path, definition, end_id=2)
    found = token_files.read_tokens(spark, path).orderBy("start").collect()
    key = [-1 if r.id is None else r.id for r in found]
    assert key == sorted(key)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    expected = sorted(((i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows), key=by_id)
    assert sorted(((r.id, r.tokens) for r in found), key=by_id) == expected


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_code_round_trip(size):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.zipf(1.3, 5000) - 1, size - 1)
    for limit in (None, 11):
        lengths = token_files.code_lengths(np.bincount(ids, minlength=size), limit)
        assert (0.5 ** lengths[lengths > 0]).sum() <= 1
        data, lanes = token_files.pack(ids, token_files.canonical_codes(lengths)[0], lengths)
        lanes = lanes.astype(np.int64)
        counts = np.full(len(lanes), token_files.LANE)
        counts[-1] = len(ids) - token_files.LANE * (len(lanes) - 1)
        assert (token_files.unpack(np.frombuffer(data, np.uint8), np.cumsum(lanes) - lanes, counts, lengths) == ids).all()


def test_sentence_pieces(spark, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    rows, model = texts(), str(tokenizer_dir / "piece_bpe_32k.model")
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    encoded = pieces.encode_texts(docs, model).cache()
    assert encoded.filter("restored").count() == len(rows)
    assert sorted(((r.id, r.text) for r in pieces.decode_tokens(encoded, model).collect()), key=by_id) == sorted(((i, t or "") for i, t in rows), key=by_id)
    # the ids are the model's own; it can't tell its space mark from a space
    processor = SentencePieceProcessor(model_file=model)
    assert {(r.id, tuple(r.tokens)) for r in encoded.collect() if r.id != 208} == {(i, tuple(processor.encode(t or ""))) for i, t in rows if i != 208}
    # joined and array lattices give the same paths
    alone = {(r.id, tuple(r.tokens)) for r in pieces.encode_texts(docs, model, listed=1).collect()}
    assert alone == {(r.id, tuple(r.tokens)) for r in encoded.collect()}
    assert pieces.encode_texts(docs.limit(0), model).count() == 0


def test_web_archive(spark):
    rng = random.Random(8)
    long = ["<p>" + "".join(rng.choice("abé \r\n") for _ in range(1500)) for _ in range(3)]
    rows = [(i, f"http://example.com/{i}", rng.choice([*long, "short", "", None])) for i in range(60)]
    rows += [rows[0], rows[0], (100, None, long[0]), (100, None, long[0]), (None, "http://example.com/x", long[1])]
    path = new_run_dir(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2026-01-01T00:00:00Z")
    assert spark.read.parquet(f"{path}/payloads").count() == len({t or "" for _, _, t in rows})
    found = warc.read_archive(spark, path).collect()
    assert sorted((r.page_id or -1, bytes(r.payload)) for r in found) == sorted((i or -1, (t or "").encode()) for i, _, t in rows)
    for payload in {bytes(r.payload) for r in found}:
        own = [r for r in found if bytes(r.payload) == payload]
        responses = [r for r in own if r.record_type == "response"]
        if len(payload) >= 1000:
            assert len(responses) == 1 and responses[0].page_id == max(r.page_id for r in own if r.page_id is not None)
            assert all(r.refers_to == responses[0].page_id for r in own if r.record_type == "revisit")
        else:
            assert len(responses) == len(own)
    for r in found:
        assert r.payload_digest == hashlib.sha1(bytes(r.payload)).hexdigest()
        assert bytes(r.record).startswith(b"WARC/1.1\r\n") and bytes(r.record).endswith(b"\r\n\r\n")
