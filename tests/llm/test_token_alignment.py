"""Token alignment against a plain version that compares byte ranges one by one."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleet_analytics.llm import token_alignment as T

MODELS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in (T.BYTE_MODEL, T.PIECE_MODEL)]
pytestmark = pytest.mark.skipif(not os.path.exists(MODELS[0]), reason="no tokenizer files")

TEXTS = [
    "The unbelievable cat, naïve façade  and   tabs\t\tend", "Elle préféréaux êtreaux", "", None, " ", "a", "日本語のテキスト 🎉 é",
    "already ▁ marked", "<|endoftext|> is text here </s>", "x" * 700, "abcab" * 300, " " * 11000 + "end", "The unbelievable cat",
    "line\nbreaks\r\n\x00 control", "The unbelievable cat",
]


def plain(texts):
    """Groups, links and counts worked out token by token, with the tokenizers' own decoding."""
    byte = Tokenizer.from_file(MODELS[0])
    byte.encode_special_tokens = True
    piece = SentencePieceProcessor(model_file=MODELS[1])
    alphabet = T.byte_encoder(MODELS[0])[1]
    spelled = lambda i: alphabet.bytes[alphabet.starts[i] : alphabet.starts[i] + alphabet.sizes[i]].tobytes()

    def piece_bytes(i):
        name = piece.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if piece.is_byte(i) else name.replace("▁", " ").encode()

    groups = []
    for text in texts:
        found = []
        if text:
            a = byte.encode(" " + text, add_special_tokens=False).ids
            b = piece.encode(text)
            sides = [[(i, spelled(i)) for i in a], [(i, piece_bytes(i)) for i in b]]
            if all(b"".join(t for _, t in side) == (" " + text).encode() for side in sides):
                ends, at = [], 0
                cuts = []
                for side in sides:
                    at, here = 0, []
                    for _, t in side:
                        at += len(t)
                        here.append(at)
                    cuts.append(here)
                common = sorted(set(cuts[0]) & set(cuts[1]))
                start = 0
                for end in common:
                    found.append(tuple([i for (i, _), e in zip(side, cut) if start < e <= end] for side, cut in zip(sides, cuts)))
                    start = end
        groups.append(found)
    documents = Counter(p for found in groups for p in {(a, b) for g in found for a in g[0] for b in g[1]})
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    rows = []
    for found in groups:
        links = [(a, b) for g in found for a in g[0] for b in g[1]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in found)
        rows.append((
            sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), len(links),
            sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links),
            hashlib.sha256(text.encode()).hexdigest() if found else "",
        ))
    return groups, rows


def table(spark, texts):
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id int, text string, links string").repartition(3)


def test_report_matches_the_plain_version(spark):
    _, want = plain(TEXTS)
    got = {r.doc_id: tuple(r)[1:] for r in T.alignment_report(table(spark, TEXTS), *MODELS).collect()}
    assert got == dict(enumerate(want))
    assert want[0][0] > 0 and want[2] == want[3] == want[7] == (0, 0, 0, 0, 0, 0, "")


def test_small_steps_give_the_same_links(monkeypatch):
    encoders = T.byte_encoder(MODELS[0]), T.piece_encoder(MODELS[1])
    found = T.align(TEXTS, *encoders)
    whole = [x.tolist() for x in T.links_of(found)]
    monkeypatch.setattr(T, "LINKS_AT_ONCE", 7)
    monkeypatch.setattr(T, "LARGE_GROUP", 3)
    assert [x.tolist() for x in T.links_of(found)] == whole


def test_groups_are_returned_whole(spark):
    groups, _ = plain(TEXTS)
    for r in T.token_groups(table(spark, TEXTS), *MODELS).collect():
        a = b = 0
        assert len(r.a_sizes) == len(groups[r.doc_id])
        for n, m, (ids_a, ids_b) in zip(r.a_sizes, r.b_sizes, groups[r.doc_id]):
            assert (r.a_ids[a : a + n], r.b_ids[b : b + m]) == (ids_a, ids_b)
            a, b = a + n, b + m
        if groups[r.doc_id]:
            assert r.byte_ends[-1] == len((" " + TEXTS[r.doc_id]).encode())


def test_fast_and_plain_byte_encoding_agree_on_all_scripts():
    encode, _ = T.byte_encoder(MODELS[0])
    byte = Tokenizer.from_file(MODELS[0])
    texts = [f" th{chr(c)}1{chr(c)}{chr(c)} .{chr(c)}!" for c in range(1, 0x20000, 37) if not 0xD800 <= c < 0xE000]
    for ids, other in zip(encode(texts), byte.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == other.ids


def test_empty_table(spark):
    assert T.alignment_report(table(spark, []), *MODELS).collect() == []


def test_query_reads_all_documents(spark, odd_dir):
    found = T.document_alignment(spark, odd_dir)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    assert all((r.n_a > 0) == bool(docs[r.doc_id]) for r in rows if "▁" not in (docs[r.doc_id] or ""))
