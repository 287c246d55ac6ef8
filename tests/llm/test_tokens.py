"""Token ids: encoding, decoding, the packed archive and counts from flat files."""

import base64
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodcast.llm import byte_bpe, token_archive, token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Invented texts that mix scripts, white space of all kinds and split characters.
TEXTS = ["", None, " ", "  two  spaces ", "line\n next\r\n\n  line", "don't we'll 'x 'S", "日本語 тест 🎉🎉é", "a　b\xa0 c   d",
         "\x1c!\x1c x\x85 \x85y", "<|endoftext|> is plain text", "repeat", "repeat", "word " * 30_000, "x" * 5_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, "other", -1) for i, t in enumerate(TEXTS)]
    # Columns named like those of the operators' own working tables.
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n int").repartition(3)


def test_ids_equal_those_of_another_library(spark, docs):
    import tiktoken
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, RANKS)
    got = {r.doc_id: r for r in byte_bpe.decode(encoded, RANKS).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        row = got[i if i != 3 else None]
        assert row.ids == other.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
        # A token starts at the character its first byte lies in.
        before, want = b"", []
        for token in row.ids:
            want.append(len((before + b"~").decode(errors="ignore").rstrip("~")) if before else 0)
            before += other.decode_single_token_bytes(token)
        assert row.char_starts == want


def test_any_white_space_is_cut_as_by_the_pattern():
    import tiktoken
    with open(RANKS, "rb") as f:
        content = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(2)
    texts = ["".join(rng.choice(list("aabs'.,1é \n\t \n\x1c\xa0\x85\u3000"), rng.integers(0, 12))) for _ in range(20_000)]
    ids, bounds = byte_bpe.ByteBpe.from_ranks(content).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [other.encode_ordinary(t) for t in texts]


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34])
    free, tight = token_archive.code_lengths(counts, 12), token_archive.code_lengths(counts, 4)
    assert (counts * free).sum() == 220  # cost of an unlimited Huffman tree
    assert tight.max() == 4 and sum(2.0 ** -int(n) for n in tight if n) == 1
    assert token_archive.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_pack_and_unpack_around_checkpoints():
    rng = np.random.default_rng(5)
    for n in (1, 511, 512, 513, 5_000):
        ids = np.minimum(rng.geometric(0.01, n), 3_000).astype(np.uint32)
        code = token_archive.HuffmanCode(token_archive.code_lengths(np.bincount(ids, minlength=3_001)))
        bits, checkpoints = code.pack(ids)
        assert (code.unpack(bits, checkpoints, n) == ids).all()


def test_archive_round_trip_in_key_order(spark, docs, tmp_path, monkeypatch):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(JSON)
    library.encode_special_tokens = True
    path = str(tmp_path / "archive")
    token_archive.write_archive(docs, path, JSON, end_id=0)
    got = token_archive.read_archive(spark, path).withColumn("crc", F.crc32("ids")).orderBy("start").collect()
    start = 0
    for row, i in zip(got, [3, 0, 1, 2, *range(4, len(TEXTS))], strict=True):  # the null key comes first
        want = np.array([*library.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes()
        assert (row.key, row.start, row.crc) == (i if i != 3 else None, start, zlib.crc32(want))
        start += len(want) // 4


def test_archive_of_no_documents(spark, docs, tmp_path):
    path = str(tmp_path / "archive")
    token_archive.write_archive(docs.limit(0), path, JSON)
    assert token_archive.read_archive(spark, path).count() == 0


def test_counts_from_flat_streams(spark, docs, tmp_path):
    path = str(tmp_path / "flat")
    token_counts.write_flat_tokens(docs, path, JSON, 50256)
    got = {r.key: r.n_tokens for r in token_counts.document_token_counts(spark.read.parquet(path), 50256).collect()}
    ids = byte_bpe.encode(docs, JSON).select("doc_id", F.size("ids").alias("n")).collect()
    assert got == {r.doc_id: r.n + 1 for r in ids}


def test_counts_from_raw_files_across_blocks(spark, tmp_path):
    end, rng = 9, np.random.default_rng(3)
    files = {"a.bin": [3, 0, 0, 2_500_000, 5], "b.bin": [1, 1_200_000, 7], "c.bin": []}
    for name, lengths in files.items():
        parts = [np.append(rng.integers(10, 60_000, n), end) for n in lengths]
        tokens = np.concatenate([*parts, [11, 12] if name == "b.bin" else []])  # b ends without an end id
        tokens.astype("<u2").tofile(tmp_path / name)
    got = token_counts.document_token_counts(token_counts.flat_file_blocks(spark, str(tmp_path)), end).collect()
    seen = {name: [(r.n_tokens, r.ended) for r in sorted((r for r in got if r.file.endswith(name)), key=lambda r: r.ordinal)] for name in files}
    assert seen["a.bin"] == [(n + 1, True) for n in files["a.bin"]]
    assert seen["b.bin"] == [(2, True), (1_200_001, True), (8, True), (2, False)]
    assert seen["c.bin"] == []
