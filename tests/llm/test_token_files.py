"""Token files against the tokenizer, and the range coder's exact round trip. All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickworks.llm import packing, rangecoder, tokenfiles

ODD_TEXTS = [None, "", " \n ", "İx ÉCOLE don't I'LL", "<|endoftext|> a", "日本語 x\xa0y क़.", "a\x0bb 12a3b ##!", "ab cd " * 3000, "ab cd"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 60_000)), max_size=300), st.integers(1, 80))
def test_coded_ids_come_back(ids, length):
    assert rangecoder.decode(rangecoder.encode(np.array(ids, np.int64), length)).tolist() == ids


def test_coder_packs_repeated_ids_and_finds_damage():
    draw = np.random.default_rng(3)
    phrases = [draw.integers(0, 49_000, 12) for _ in range(5)]
    ids = np.concatenate([phrases[i] for i in draw.integers(0, 5, 4000)])
    data = rangecoder.encode(ids, 2000)
    assert np.array_equal(rangecoder.decode(data), ids) and len(data) < len(ids) / 2
    broken = bytearray(data)
    broken[-20] ^= 1
    with pytest.raises(ValueError, match="check sum"):
        rangecoder.decode(bytes(broken))


def test_new_words_are_encoded_together_and_known_ones_not_again(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, tokenizer, calls = packing.WordEncoder(path), Tokenizer.from_file(path), []
    encode_some = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts, *rest: calls.append(len(texts)) or encode_some(texts, *rest))
    words = [f"é{chr(97 + i // 26)}{chr(97 + i % 26)}{mark}" for i in range(200) for mark in ("%%", "", ".")]
    texts = [f" {' '.join(words)}\n", "", " ", *words]
    want = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert encoder.encode(texts) == want and len(calls) < 10
    calls.clear()
    assert encoder.encode(texts) == want and not sum(calls)


@pytest.mark.parametrize("section_ids", [500, tokenfiles.SECTION_IDS])
def test_files_hold_every_document_in_order(spark, section_ids):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, text, "other") for i, text in zip([7, 3, 90, 1, 2, 55, 8, 40, 40], ODD_TEXTS)] + [(None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string").repartition(3)
    files = tokenfiles.write_token_files(docs, tokenfiles.token_folder(spark), path, section_ids=section_ids)
    got = [tuple(r) for r in tokenfiles.read_token_files(files).orderBy("start").collect()]
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_no_documents_make_no_files(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    files = tokenfiles.write_token_files(docs, tokenfiles.token_folder(spark), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert files.count() == 0 and tokenfiles.read_token_files(files).count() == 0
