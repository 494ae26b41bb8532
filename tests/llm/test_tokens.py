"""Token files, token counts and packing against the tokenizer's own output for whole texts."""

from __future__ import annotations

import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import packing, token_counts, token_files
from tessera.llm.pieces import encoder, tokenizer_path


def ids_of(name, text):
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    own = encoder(tokenizer_path(name))
    parts = st.sampled_from([" ", "  ", "a", "B's", "é", "\n", "　", "\x1c", "<|endoftext|>", "12", "!?", "́"])

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(parts, max_size=9).map("".join), min_size=1, max_size=5))
    def check(texts):
        got = own.encode(pa.array(texts))
        assert [g.tolist() for g in got] == [w.tolist() for w in own.whole(texts)]

    check()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_are_cut_at_the_last_space_of_a_run(name):
    texts = pa.array(["a  b c   d \n e ", None, "", "x y", "p  <|endoftext|> q"])
    got = encoder(tokenizer_path(name)).cut(texts).to_pylist()
    assert [[p.lstrip("\U0010ffff") for p in pieces] for pieces in got[:4]] == [
        ["a ", "b", "c  ", "d \n", "e "], [""], [""], ["x", "y"]]


def test_token_files_read_back_every_id_in_order(spark, odd_docs):
    folder = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(odd_docs, folder, tokenizer_path("byte_bpe_50k.json"))
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    want = {(r["doc_id"], r["text"]) for r in odd_docs.collect()}
    assert len(got) == odd_docs.count()
    assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in got), key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        assert (r["start"], r["n_tokens"]) == (start, len(r["ids"]))
        start += len(r["ids"])
    ids = {r["doc_id"]: r["ids"] for r in got}
    for doc_id, text in want:
        assert ids[doc_id] == [*ids_of("byte_bpe_50k.json", text), token_files.END_OF_DOCUMENT]


def test_token_counts_match_the_tokenizer(odd_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    want = sorted(((r["doc_id"] if r["doc_id"] is not None else -1, len((r["text"] or "").encode()),
                    len(ids_of("byte_bpe_50k.json", r["text"]))) for r in odd_docs.collect()))
    for frequent in (0, 50, 10 ** 6):  # all pre-tokens joined, some, none
        got = token_counts.count_tokens(odd_docs, path, frequent)
        assert sorted((-1 if a is None else a, b, c) for a, b, c in got.collect()) == want


def test_empty_tables(spark, no_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    assert token_counts.count_tokens(no_docs, path).count() == 0
    assert packing.packed_documents(no_docs).count() == 0
    folder = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(no_docs, folder, path)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_packing_places_every_token_once(odd_docs):
    rows = packing.packed_documents(odd_docs).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].append((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
    assert sorted(sequences) == list(range(len(sequences)))
    times = Counter(r["doc_id"] for r in odd_docs.collect())
    for r in odd_docs.collect():
        ids = np.array([*ids_of("word_bpe_49k.json", r["text"]), packing.END_OF_DOCUMENT], "<u4")
        want = [(a, len(ids[a:a + 2048]), zlib.crc32(ids[a:a + 2048].tobytes()), len(ids))
                for a in range(0, len(ids), 2048)]
        assert sorted(documents[r["doc_id"]]) == sorted(want * times[r["doc_id"]])


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 4), min_size=1, max_size=6), st.integers(0, 40))
def test_fill_finds_the_largest_sum(counts, room):
    sums = {0}
    for length, n in counts.items():
        sums |= {s + length * k for s in sums for k in range(1, n + 1)}
    chosen = packing.fill(counts, room)
    assert all(0 < n <= counts[length] for length, n in chosen.items())
    assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)
