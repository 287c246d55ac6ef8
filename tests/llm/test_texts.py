"""Secrets, benchmark items, chat texts and languages over small made-up rows."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from moodcast.llm import chat_format, decontamination, language_id, secret_scan
from moodcast.llm.automaton import Automaton


def test_automaton_agrees_with_re():
    rng = random.Random(1)
    for pattern in (r"ab?c{2,3}|[^a-c]+d", r"(?i:key)[:=]\x20*[0-9]+", r"(a|ab)(c|bcd)x{0,2}"):
        forwards, backwards = Automaton([pattern]), Automaton([pattern], backwards=True)
        for _ in range(400):
            text = "".join(rng.choices("abcdxKeEy:= 01", k=rng.randrange(12)))
            ends = [n for n in range(1, len(text) + 1) if re.fullmatch(pattern, text[:n])]
            assert forwards.longest(text.encode()) == max(ends, default=0)
            starts = [n for n in range(1, len(text) + 1) if re.fullmatch(pattern, text[-n:])]
            assert backwards.longest(text.encode()[::-1]) == max(starts, default=0)


def test_secrets_equal_those_of_single_expressions(spark):
    """All credentials are invented."""
    rng = random.Random(3)
    parts = ["token=", 'API_KEY" : "', "passwd", "secret", "=", ":", " ", '"', "é", "abcdefgh12", "short", "AKIA", "QWERTY12", "ABCDEFGHIJKLMNOP",
             "0123456789abcdef" * 2, "f", "\n", "ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(400)), "token=" + "x" * 5_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    got = {r.doc_id: r.secrets for r in secret_scan.find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        want = []
        for order, rule in enumerate(secret_scan.RULES):
            for m in re.finditer(f"(?:{rule.lead})({rule.value})", text or ""):
                if len(m[1]) >= rule.least:
                    want.append((m.start(), order, rule.kind, m.end()))
        assert [(s.start, s.kind, s.end) for s in got[i]] == [(s, k, e) for s, _, k, e in sorted(want)], text
    assert sum(map(len, got.values())) > 300


def test_benchmark_items_in_documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3_000)]
    items = {i: " ".join(rng.choices(words, k=k)) for i, k in enumerate([4, 5, 6, 9, 14, 30, 60, 60])}
    items[20] = items[5].upper()  # the same item again
    texts = [None, "", "w1 w2", items[0]]
    for item in items.values():
        for changes in (0, 1, 2, 3, 6):
            parts = item.split()
            for at in rng.sample(range(len(parts)), min(changes, len(parts))):
                parts[at] = "other"
            texts.append(" ".join([*rng.choices(words, k=200), *parts, *rng.choices(words, k=rng.choice([3, 3_000]))]) + ".")
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1], (None, texts[6], 0)], "doc_id long, text string, n int")
    benchmark = spark.createDataFrame([*items.items(), (98, None), (99, " ")], "item_id long, text string")

    def shingles(text, size):
        parts = re.findall(r"[a-z0-9]+", (text or "").lower())
        return {" ".join(parts[i:i + size]) for i in range(len(parts) - size + 1)}

    want = {}
    for i, item in items.items():
        size = min(5, len(item.split()))  # shorter items are sought as they are
        for d, text in [*enumerate(texts), (None, texts[6])]:
            found = len(shingles(text, size) & shingles(item, size))
            if i != 20 and found >= 0.8 * len(shingles(item, size)):
                want[d, i] = found
    assert sum(i == 0 for _, i in want) > 1
    got = decontamination.contained_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id): r.n_found for r in got} == want and len(got) == len(want) > 12
    assert decontamination.contained_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.contained_items(docs.limit(0), benchmark).count() == 0


def test_chat_texts_read_back(spark):
    """Invented turns; some hold the marks of the format itself."""
    tricky = ["<|start|>", "<\\|text|>", "<\\\\|", "<", "<|next|>hi", "\\", "", None, "日本 <|", "### x </turn>"]
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", None, "<|text|>"]), rng.choice(tricky), "x")
            for c in range(30) for t in range(rng.randrange(1, 9))]
    rows += [(40, 1, "user", "same", "x")] * 2 + [(40, None, "assistant", "first", "x"), (None, 0, "user", "a", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    formatted = {r.conv_id: r.formatted for r in chat_format.format_conversations(turns).collect()}
    assert formatted[40] == "<|start|>assistant<|text|>first<|start|>user<|text|>same<|next|>same"
    for conv in {r[0] for r in rows}:
        own = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x, _ in rows if c == conv)
        # Order within equal turns follows the escaped texts; here they are the same rows.
        answers = "".join(x for _, r, x in own if r == "assistant")
        digest = [hashlib.sha256(s.encode()).hexdigest() for s in ("".join(f"{r}\n{x}\n" for _, r, x in own), answers)]
        row = got[conv]
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == (len(own), digest[0], len(answers), digest[1])
        assert row.formatted_chars == len(formatted[conv])
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_language_of_unseen_texts(spark):
    rng = random.Random(9)
    syllables = {"aa": ["ka", "ro", "mi"], "bb": ["the", "ing", "ou"], "cc": ["é", "aux", "ri"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randrange(3, 40))), lang)
            for i, lang in enumerate(rng.choices(list(syllables), k=400))]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 + 3!", None), (902, "", "bb"), (None, "karomi kakaro mirori", None)],
                                 "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    model = language_id.fit(docs.where("doc_id < 300"), docs_per_language=60)
    assert (model.weights == 0).mean() > 0.9  # the penalty leaves few features
    got = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    unseen = [(got[i].lang_pred == lang) for i, _, lang in rows if i >= 300]
    assert sum(unseen) >= 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902, None)] == ["und", "und", "und", "aa"]
    nothing = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict(docs, nothing).collect()} == {"und"}


def test_secret_digests(spark):
    """An invented password and access key."""
    from moodcast.llm.queries import secret_digests
    text = "é password: hunter2hunter2 AKIAABCDEFGHIJKL"
    rows = secret_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    spans = "assign:2:26,access:27:43"
    assert tuple(rows[0]) == (1, 1, 1, 0, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(rows[1]) == (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
