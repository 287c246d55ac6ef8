"""The digests that jobs return, against the operators' plain meaning."""

from __future__ import annotations

import hashlib
import random
import zlib

from moodcast.llm import queries


def test_held_out_documents_are_not_learnt_from(spark):
    """Only held-out documents are in language "cc", so nothing can be called that."""
    rng = random.Random(4)
    syllables = {"aa": ["ka", "ro", "mi"], "bb": ["the", "ing", "ou"], "cc": ["zyx", "vwu", "qpq"]}
    rows = []
    for i in range(300):
        held_out = zlib.crc32(str(i).encode()) % 4 == 2
        lang = "cc" if held_out and i % 3 == 0 else ("aa", "bb")[i % 2]
        rows.append((i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang))
    docs = spark.createDataFrame([*rows, (None, None, "aa")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in queries.held_out_languages(docs).collect()}
    assert len(got) == len(rows) + 1 and got[None].lang_pred == "und"
    for i, _, lang in rows:
        assert got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert got[i].lang_pred in ("aa", "bb") and (lang == "cc" or got[i].lang_pred == lang)


def test_digest_of_what_repeated_passages_leave(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(1, f"first {passage}"), (2, f"a\n{passage}  b"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.repeated_passages_removed(spark, str(tmp_path)).collect()}
    kept = {1: (21, 0, f"first {passage}"), 2: (22, 20, "a b"), 3: (0, 0, "")}
    assert got == {i: (n, removed, hashlib.sha256(text.encode()).hexdigest()) for i, (n, removed, text) in kept.items()}
