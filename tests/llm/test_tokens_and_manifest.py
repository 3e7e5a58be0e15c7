"""Token files, token alignment and dataset manifests against plain versions of their rules, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import id_coder, merkle, pieces, token_alignment, token_files
from starload.session import run_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PARTS = ["a", "the", " of", "ing", "É", "é", "é", " ", "  ", "\n", "\t", " ", "　", "'s", "'", "12", ".", ",", "<|endoftext|>", "<|", "中", "😀", "\x00", "▁", "ﬁ", "Σ", "Zürich "]


@pytest.fixture(scope="module")
def texts():
    """Random mixtures of odd parts, a long text, blanks, nulls, and a repeated row."""
    draw = random.Random(3)
    rows = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 30))) for _ in range(300)]
    rows += ["the ring of the king " * 3000, "x" * 5000, "", " ", None, None]
    rows = [*enumerate(rows), (7, rows[7]), (None, "no id"), (None, None), (-5, "first")]
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i and i % 9 else None, "en" if i else None, len(t or ""), "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int, at string, group int").repartition(5)


def tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{FOLDER}/{name}")


@pytest.mark.parametrize("count", [0, 1, 2, 255, 600, 30_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 500, 1 << 18])
def test_coded_ids_come_back(count, vocabulary):
    draw = np.random.default_rng(count + vocabulary)
    ids = (draw.zipf(1.3, count) % vocabulary).astype(np.uint32)
    assert np.array_equal(id_coder.decode_ids(id_coder.encode_ids(ids), count), ids)


def test_repetition_is_compressed():
    ids = np.tile(np.random.default_rng(1).integers(0, 50_000, 300), 1000).astype(np.uint32)
    assert len(id_coder.encode_ids(ids)) < len(ids) / 2


def test_pieces_give_the_tokens_of_whole_texts(texts):
    import pyarrow as pa

    column = [t for _, t in texts]
    for name, plain in (("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)):
        with open(f"{FOLDER}/{name}", "rb") as file:
            loaded = pieces.load_tokenizer(file.read(), plain)
        ids, bounds = pieces.token_ids(pa.array(column), name, loaded)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [loaded.encode(t or "", add_special_tokens=False).ids for t in column]


def expected_tokens(texts):
    plain = tokenizer("word_bpe_49k.json")
    return sorted(((i is not None, i or 0), [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in texts)


@pytest.mark.parametrize("block_ids, file_bytes", [(1 << 20, 1 << 26), (1000, 20_000)])
def test_token_files_return_what_was_written(spark, documents, texts, block_ids, file_bytes):
    path = run_dir(spark, "test")
    token_files.write_token_files(documents, path, f"{FOLDER}/word_bpe_49k.json", 2, block_ids=block_ids, file_bytes=file_bytes)
    rows = token_files.token_positions(token_files.read_token_files(spark, path)).orderBy("start").collect()
    assert sorted(((r["id"] is not None, r["id"] or 0), r["ids"]) for r in rows) == expected_tokens(texts)
    assert [r["id"] for r in rows] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    start = 0
    for r in rows:
        assert r["start"] == start and r["n_tokens"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        start += r["n_tokens"]


def test_a_damaged_block_costs_only_its_documents():
    ids = np.arange(30, dtype=np.uint32)
    whole = token_files.BEGINS | token_files.ENDS | token_files.NAMED
    begun, ended = token_files.BEGINS | token_files.NAMED, token_files.ENDS | token_files.NAMED
    blocks = [
        token_files.write_block([(1, 10, whole), (2, 20, begun)], ids, 0),
        token_files.write_block([(2, 10, ended), (3, 20, begun)], ids, 1),
        token_files.write_block([(3, 10, ended), (4, 20, whole)], ids, 2),
    ]
    found = lambda *parts: [(doc, at, len(x)) for doc, at, x in token_files.documents_of(b"\n".join(parts))]
    assert found(*blocks) == [(1, 0, 10), (2, 10, 30), (3, 40, 30), (4, 70, 20)]
    broken = blocks[1][:-3] + b"???"
    assert [doc for doc, _, _ in found(blocks[0], broken, blocks[2])] == [1, 4]
    assert [doc for doc, _, _ in found(blocks[0][:-9], blocks[1], blocks[2])] == [3, 4]


def plain_alignment(texts):
    """Groups and links of each text, position by position."""
    import sentencepiece

    a, b = tokenizer("byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    value = token_alignment.byte_values()
    found = []
    for doc, text in texts:
        raw = (" " + text).encode() if text else b""
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        tokens = [[bytes(value[c] for c in a.id_to_token(i)) for i in ids[0]], [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids[1] for p in [b.id_to_piece(i)]]]
        spans = []
        for side, values in zip(ids, tokens, strict=True):
            at = 0
            spans.append([])
            for i, token in zip(side, values, strict=True):
                spans[-1].append((at, at + len(token), i))
                at += len(token)
        if any(b"".join(values) != raw for values in tokens):
            spans = [[], []]
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans) for low, high in zip([0, *ends], ends))
        links = [(i, j) for s, e, i in spans[0] for u, v, j in spans[1] if u < e and s < v]
        found.append((doc, len(spans[0]), len(spans[1]), len(ends), links, groups))
    return found


@pytest.mark.parametrize("at_once", [token_alignment.LOOKED_UP_PAIRS, 300])
def test_alignment_equals_a_scan(documents, texts, at_once):
    short = [(i, t) for i, t in texts if len(t or "") < 6000]
    expected = plain_alignment(short)
    docs = Counter(pair for *_, links, _ in expected for pair in set(links))
    best = {}
    for (a, _), n in docs.items():
        best[a] = max(best.get(a, 0), n)
    rows = [(i, n_a, n_b, n, len(links), sum(docs[p] == best[p[0]] for p in links), sum(docs[p] for p in links), groups) for i, n_a, n_b, n, links, groups in expected]
    documents = documents.where("text is null or length(text) < 6000").select("doc_id", "text", F.lit(1).alias("row"))
    counted = token_alignment.count_token_pairs(documents, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
    assert {(r["a"], r["b"]): r["docs"] for r in counted.pairs.collect()} == docs
    key = lambda r: (r[0] is not None, r[0] or 0, r[-1])
    assert sorted(map(tuple, token_alignment.align_tokens(documents, counted, at_once=at_once).collect()), key=key) == sorted(rows, key=key)
    assert any(r[1] == 0 for r in rows) and any("," in r[-1] for r in rows)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(hashes, fanout):
    """(top, path of each leaf) of a list of leaf hashes."""
    paths, where, nodes = [[] for _ in hashes], list(range(len(hashes))), hashes
    while len(nodes) > 1:
        for leaf, at in enumerate(where):
            run = at - at % fanout
            paths[leaf].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + fanout])))
        nodes = [sha("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]
        where = [at // fanout for at in where]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_manifest_equals_a_plain_tree(documents, fanout):
    columns = merkle.LEAF_COLUMNS
    leaf = lambda r: sha("".join("-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in columns))
    groups = {}
    for r in documents.collect():
        groups.setdefault(r["source"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    names = sorted(groups, key=lambda s: (s is not None, s or ""))
    trees = [plain_tree([h for *_, h in sorted(groups[s])], fanout) for s in names]
    root, above = plain_tree([top for top, _ in trees], fanout)
    expected = []
    for s, (top, paths), further in zip(names, trees, above, strict=True):
        for (named, doc, h), path in zip(sorted(groups[s]), paths, strict=True):
            expected.append((named, doc, h, top, root, sha("".join(x + y for x, y in path + further))))
    found = merkle.build_manifest(documents, fanout=fanout).proofs().withColumn("proof", merkle.proof_hash()).withColumn("folded", merkle.fold("leaf")).collect()
    assert sorted((r["id"] is not None, r["id"] or 0, r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == sorted(expected)
    assert {r["folded"] for r in found} == {root}


def test_changed_and_missing_rows_are_found(documents):
    manifest = merkle.build_manifest(documents)
    assert {r["verified"] for r in merkle.verify(manifest, documents).collect()} == {True}
    changed = documents.where("doc_id is null or doc_id != 20").withColumn("lang", F.when(F.col("doc_id") == 21, "xx").otherwise(F.col("lang")))
    wrong = merkle.verify(manifest, changed).where("not verified").collect()
    assert {(r["id"], r["folded_root"] is None) for r in wrong} == {(20, True), (21, False)}


def test_a_single_row_is_its_own_root_and_empty_tables_have_none(spark, documents):
    one = merkle.build_manifest(documents.where("doc_id = 3")).proofs().withColumn("proof", merkle.proof_hash()).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == sha("")
    none = documents.where("false")
    assert merkle.verify(merkle.build_manifest(none), none).count() == 0
    counted = token_alignment.count_token_pairs(none, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
    assert counted.pairs.count() == 0 and token_alignment.align_tokens(none, counted).count() == 0
    path = run_dir(spark, "test")
    token_files.write_token_files(none, path, f"{FOLDER}/word_bpe_49k.json", 2)
    assert token_files.token_positions(token_files.read_token_files(spark, path)).count() == 0


def test_texts_are_cut_after_accented_letters_but_not_after_wide_spaces():
    import pyarrow as pa

    wide = "a  b  c　 d\u0085 e"
    found = pieces.Pieces(pa.array(["né à côté d'un café là", wide]))
    assert [found.distinct[i] for i in found.index] == ["né", " à", " côté", " d", "'un", " café", " là", wide]
