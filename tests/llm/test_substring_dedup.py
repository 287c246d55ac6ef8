"""Removal of repeated passages against brute force over small made-up documents."""

import random

from moodcast.llm.substring_dedup import without_repeats


def brute_force(rows, window):
    last = max(i for i, _ in rows if i is not None) + 1
    split = [(last if i is None else i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            first[key] = min(first.get(key, i), i)
    for (i, _), (place, words) in zip(rows, split):
        gone = {at + k for at in range(len(words) - window + 1) if first[tuple(words[at:at + window])] < place for k in range(window)}
        yield i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


def test_equals_brute_force(spark):
    rng = random.Random(6)
    words = ["a", "b", "ö", "word", *(f"w{i}" for i in range(500))]
    passages = [" ".join(rng.choices(words, k=k)) for k in (12, 13, 14, 40, 200)]
    rows = [(i, "  ".join(rng.choices(passages, k=rng.randrange(3)) + rng.choices(words, k=rng.randrange(40)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "a " * 60), (103, "a " * 30), (104, rows[3][1]), (None, passages[3]), (None, passages[3] + " x"),
             (105, passages[2]), (105, passages[2]), (105, "other " + passages[4]), (106, " ".join(rng.choices(words, k=20_000)) + " " + passages[1])]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, window int, place int").repartition(5)

    def order(found):
        return sorted(found, key=lambda r: (str(r[0]), *r[1:]))

    for window in (13, 3):
        got = [(r.doc_id, r.n_words, r.n_removed, r.kept) for r in without_repeats(docs, window).collect()]
        assert order(got) == order(brute_force(rows, window))
    assert without_repeats(docs.limit(0)).count() == 0
