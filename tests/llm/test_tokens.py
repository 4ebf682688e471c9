"""Packing, token files and chat formatting read back exactly."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from wayfarer.llm.chat import MARK, escape, format_conversations, read_conversations, turns_of, unescape
from wayfarer.llm.packing import SEQUENCE, WINDOW, Mixture, pack_documents, pieces_of
from wayfarer.llm.token_index import WaveletMatrix, read_token_shards, write_token_shards
from wayfarer.llm.tokens import tokenizer_file


def ids_of(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}


def test_every_token_is_packed_once_without_gaps(docs, no_docs, texts):
    ids = ids_of(texts)
    pieces = sorted(pack_documents(docs).collect(), key=lambda p: (p.sequence_id, p.offset))
    at, left = 0, {i: {} for i in ids}
    for p in pieces:
        assert (p.sequence_id, p.offset) == divmod(at, SEQUENCE) and p.offset + p.length <= SEQUENCE
        assert p.token_ids == ids[p.doc_id][p.start : p.start + p.length] and p.doc_tokens == len(ids[p.doc_id])
        left[p.doc_id][p.start] = p.length
        at += p.length
    assert all(sum(v.values()) == len(ids[i]) for i, v in left.items())
    assert pack_documents(no_docs).count() == 0


def test_windows_keep_to_the_mixture():
    totals = np.array([4_000_000, 1_000_000, 3_000_000])
    for weights in (totals.astype(float), np.array([1.0, 1.0, 2.0])):
        mixture = Mixture(totals, weights)
        pieces = pieces_of(mixture, np.arange(3), np.zeros(3, np.int64), totals)
        order = np.argsort(pieces["position"])
        assert (np.cumsum(pieces["length"][order])[:-1] == pieces["position"][order][1:]).all()
        first = pieces["position"] < 20 * WINDOW
        share = np.bincount(pieces["row"][first], pieces["length"][first]) / (20 * WINDOW)
        assert np.abs(share - weights / weights.sum()).max() < 0.01


def test_token_files_give_back_every_document(docs, no_docs, texts):
    ids, start = ids_of(texts), 0
    blocks = write_token_shards(docs)
    got = {r.doc_id: r for r in read_token_shards(blocks).collect()}
    for i in sorted(ids):
        data = np.array(ids[i], "<u4").tobytes()
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids[i]), zlib.crc32(data))
        start += len(ids[i])
    assert read_token_shards(write_token_shards(no_docs)).count() == 0


def test_wavelet_matrix_answers_without_unpacking():
    for kind in (np.uint16, np.uint32):
        ids = np.random.default_rng(3).integers(0, 300, 5001).astype(kind)
        matrix = WaveletMatrix(WaveletMatrix.planes_of(ids), len(ids))
        assert (matrix.all() == ids).all()
        for at in (0, 7, 2500, 5000):
            value = int(ids[at])
            places = np.flatnonzero(ids == value)
            assert matrix.access(at) == value and matrix.count(value, at) == (places < at).sum()
            assert [matrix.select(value, k) for k in range(len(places))] == places.tolist() and matrix.select(value, len(places)) == -1


def test_chat_keeps_turns_and_learns_assistant_texts_only(spark):
    # Made up: texts that try to look like the template's own marks.
    odd = [MARK, "<\\|endoftext|>", "<", "|", "", None, f"a {MARK} b ", "\n\n x \n", "é日本<", "</s>[INST] ok [/INST]"]
    assert all(unescape(escape(t or "")) == (t or "") and MARK not in escape(t or "") for t in odd)
    rows = [(7, n, role, t) for n, (role, t) in enumerate((r, t) for r in ("user", "assistant", "assistant", None) for t in odd)]
    rows += [(8, 2, "assistant", "second"), (8, 1, "user", "first"), (8, 1, "user", "first"), (None, None, "user", "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns)
    got = {r.conv_id: r for r in formatted.collect()}
    assert turns_of(got[7].formatted) == [(r or "", t or "") for _, _, r, t in rows[:40]]
    assert turns_of(got[8].formatted) == [("user", "first"), ("user", "first"), ("assistant", "second")] and len(got) == 3
    read = {r.conv_id: r for r in read_conversations(formatted).collect()}
    assert read[7].loss_chars == 2 * sum(len(t or "") for t in odd) and read[8].loss_chars == 6 and read[None].loss_chars == 0
    assert format_conversations(turns.where("false")).count() == 0
