"""Text statistics against plain loops; boosted trees; the verdict on made-up documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from moodcast.llm import boosting, quality_rules

SPACE = " \t\n\r\f\v"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            len(lines), len(set(words)), sum(w[-1] in ".!?" for w in words)]


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t\v", "a", "one word \x1c", "x " * 8, "x " * 9, "a b\na b\n a b\n\n\n", "#*$%&|<> é ü.\r\nz!"]
    for size in (5, 30, 200, 700):
        texts += ["".join(rng.choice(["a", "bé", "c."]) + rng.choice(" \n") for _ in range(size)) for _ in range(6)]
    passage = " ".join(f"w{i}" for i in range(20))
    return [*texts, f"{passage} between {passage}", passage, passage, " ".join(map(str, range(9000)))]


def test_counts_match_plain_loops():
    texts = made_up_texts()
    assert quality_rules.counts(pa.array(texts)).tolist() == [plain_counts(t) for t in texts]
    assert quality_rules.counts(pa.array([], pa.string())).shape == (0, 8)


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(3000, 3))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(float)
    free = boosting.fit(rows[:2000], labels[:2000], np.zeros(3))
    assert ((free.predict(rows[2000:]) > 0.5) == (labels[2000:] > 0.5)).mean() > 0.9
    # A wave along feature 0: predictions held to one direction still never turn.
    wave = (np.sin(3 * rows[:, 0]) + rows[:, 1] > 0).astype(float)
    for direction in (1, -1):
        held = boosting.fit(rows, wave, np.array([direction, 0, 0]))
        for other in (-1.0, 0.0, 1.5):
            line = np.stack([np.linspace(-3, 3, 200), np.full(200, other), np.zeros(200)], axis=1)
            assert (np.diff(held.predict(line)) * direction >= -1e-12).all()
    assert boosting.fit(rows[:0], labels[:0], np.zeros(3)).predict(rows[:2]).tolist() == [0.5, 0.5]


def test_documents_are_judged(spark):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(300)]
    good = [" ".join(rng.choices(words, k=60)) + "." for _ in range(150)]
    bad = [" ".join(w + "$$$" for w in rng.choices(words, k=60)) for _ in range(150)]
    texts = [*good, *bad, "too short", "the same eight words again and again here " * 5, None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, good[0], "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)] + [(1, None), (None, 1), (9999, 1)], "doc_id long, quality int")
    rows = quality_rules.judge(docs.repartition(3), labels).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) + 1
    assert all(got[i].kept == (i < 150) and not got[i].base_failed for i in range(300))
    assert all(got[i].base_failed and not got[i].kept for i in (300, 301, 302)) and got[None].kept
    unlabelled = quality_rules.judge(docs, labels.limit(0)).where("kept").count()
    assert unlabelled == 301  # only the fixed rules are left
    assert quality_rules.judge(docs.limit(0), labels).count() == 0
