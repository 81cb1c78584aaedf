"""Fingerprints, periodic runs, conversation repair and the whole preparation, against plain Python."""

import random
import re
import time

import numpy as np
import pandas as pd
import pytest

from situs.llm import conversations, fingerprints, language, periodic_runs, private_data

# All texts and turns in these tests are made up for them.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "two words"), (5, "long " * 30000)]


def test_fingerprints_estimate_similarity(documents):
    pick = random.Random(4)
    texts = [[f"w{pick.randrange(10**6)}" for _ in range(pick.choice([3, 7, 40, 900]))] for _ in range(80)]
    edited = [t[: -(len(t) // k)] + [f"x{i}" for i in range(len(t) // k)] for t, k in zip(texts, [3, 5, 20, 400] * 20)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts + edited)]
    found = {r["doc_id"]: bytes(r["f"]) for r in fingerprints.add_fingerprints(documents(rows), {"f": "text"}).collect()}
    cut = lambda t: {tuple(t[k : k + 5]) for k in range(max(1, len(t) - 4))}
    pairs = [(i, j) for i in range(80) for j in (80 + i, i - 1 if i else 79)]
    values = fingerprints.likeness.func(*(pd.Series([found[p[k]] for p in pairs]) for k in (0, 1)))
    exact = [len(cut(a) & cut(b)) / len(cut(a) | cut(b)) for a, b in (((texts + edited)[i], (texts + edited)[j]) for i, j in pairs)]
    assert np.abs(values - exact).max() < 0.12 and abs(np.mean(values - exact)) < 0.01


def test_fingerprints_of_odd_texts(documents):
    docs = documents(ODD)
    found = fingerprints.add_fingerprints(docs, {"score": "text"})
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "score"]
    by_id = {r["doc_id"]: bytes(r["score"]) for r in found.collect()}
    assert by_id[1] == by_id[2] == by_id[3] == b"" and len(by_id[4]) == fingerprints.BINS * fingerprints.BITS // 8
    assert fingerprints.add_fingerprints(docs.limit(0), {"f": "text"}).count() == 0


def _plain_runs(items):
    found, n = [], len(items)
    for q in range(1, n // 3 + 1):
        start = None
        for k in range(n - q + 1):
            if k < n - q and items[k] == items[k + q]:
                start = k if start is None else start
            elif start is not None:
                length = k - start + q
                within = any(q % p == 0 and a <= start and start + length <= a + m for a, m, p in found)
                if length >= max(24, 3 * q) and not within:
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_a_comparison_at_every_distance(documents):
    pick, rows = random.Random(6), []
    for i in range(150):
        words: list[str] = []
        while len(words) < pick.choice([10, 60, 150]):
            part = [pick.choice("abcdefgh"[: pick.choice([1, 2, 8])]) for _ in range(pick.randrange(1, 12))]
            words += part * pick.choice([1, 1, 3, 6, 30])
        rows.append((10 + i, "\n".join(words)))
    found = {r["doc_id"]: r for r in periodic_runs.find_periodic_runs(documents([*rows, *ODD])).collect()}
    for i, text in rows:
        words = text.split()
        runs = _plain_runs(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert (found[i]["n_words"], [tuple(r) for r in found[i]["runs"]]) == (len(words), runs)
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert found[5]["collapsed"] == "long" and found[1]["collapsed"] == "" and found[3]["runs"] == []


def _cheapest(turns):
    """Cheapest repair by trying all edits, with at most two insertions in a row."""
    after, kept = {"": "u", "s": "u", "u": "a", "a": "u"}, {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    def inserted(audits):
        out = step = dict(audits)
        for _ in range(2):
            step = {(after[s], a + "I"): c + 3 for (s, a), c in step.items()}
            out = out | step
        return out

    audits, seen = {("", ""): 0}, set()
    for role, text in turns:
        gone = not text.strip() or (role, text) in seen
        extra = 3 * (not gone and text.strip()[-1] not in ".!?")
        seen.add((role, text))
        new = {}
        for (s, a), c in inserted(audits).items():
            new[s, a + "D"] = c + 4
            if not gone:
                new[after[s], a + "R"] = c + 3 + extra
                if (s, role[:1]) in kept:
                    new[role[:1], a + "K"] = c + extra
        audits = new
    return min((c, a) for (s, a), c in inserted(audits).items() if s in ("", "a"))


@pytest.mark.parametrize("settle", [1, 3, 256])
def test_cheapest_repairs(monkeypatch, settle):
    monkeypatch.setattr(conversations, "SETTLE_AFTER", settle)
    pick = random.Random(settle)
    for _ in range(300):
        turns = [(pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice(["a.", "b", "c!", " ", "d. "])) for _ in range(pick.randrange(6))]
        repair = conversations.Repair()
        edits = list(repair.edits((k, r, t, (r, t) in turns[:k]) for k, (r, t) in enumerate(turns)))
        assert (repair.cost, "".join(e[0] for e in edits)) == _cheapest(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for letter, role, _ in edits if letter != "D"))


def test_equal_hashes_of_different_audits_are_told_apart():
    a, b = conversations.Step("K", None), conversations.Step("K", None)
    x, y = conversations.Step("D", a), conversations.Step("R", a)
    y.hash = x.hash
    assert conversations.comes_first(x, y) and not conversations.comes_first(y, x) and conversations._alike(a, a) and b is not a


def test_long_conversation_keeps_few_turns_waiting():
    pick, repair, most = random.Random(1), conversations.Repair(), 0
    for _ in repair.edits((k, pick.choice(["user", "assistant"]), f"{k}.", False) for k in range(20000)):
        most = max(most, len(repair.waiting))
    assert most <= 2 * conversations.SETTLE_AFTER


def test_odd_conversations(spark):
    rows = [(1, None, "user", "a."), (1, 0, "assistant", "b."), (1, 3, "user", "a."), (2, 0, None, None), (None, 5, "user", "x"), (3, 1, "user", "q?"), (3, 1, "assistant", "r.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS cost")
    found = {r["conv_id"]: r for r in conversations.audit_conversations(turns).collect()}
    # Turns with equal numbers come in the order of their roles.
    assert (found[1]["gaps"], found[1]["duplicate"], found[1]["audit"]) == (2, 1, "KKD") and found[3]["audit"] in ("DKI", "RRD", "DDD", "IKD", "IKKI", "RR")
    assert (found[2]["blank"], found[2]["audit"]) == (1, "D") and found[None]["audit"] == "D"
    left = conversations.repaired_turns(turns).where("conv_id = 1").orderBy("position").collect()
    assert [(r["position"], r["edit"], r["role"], r["text"]) for r in left] == [(0, "K", "user", "a."), (1, "K", "assistant", "b.")]
    assert conversations.audit_conversations(turns.limit(0)).count() == 0


def test_long_texts_are_searched_in_reasonable_time():
    begin = time.perf_counter()
    private_data.search_text("7" * 1_000_000)
    spans, found = private_data.search_text(" ".join(f"10.0.0.{k % 256} id{k}123456" for k in range(8000)))
    assert len(spans) == 8000 and len(found) == 16000
    private_data.search_text(",".join("10.0.0.1" for _ in range(8000)))
    assert time.perf_counter() - begin < 20


def test_word_scores_do_not_depend_on_their_portions(monkeypatch):
    found = language._letters(["the house and that thing", "das haus und dieser zug", None])
    model = language.LanguageModel(["a", "b"], np.random.default_rng(1).normal(size=(language.BUCKETS, 2)).astype(np.float32), np.zeros((len(language.SCRIPTS), 2), np.float32))
    whole = language.word_scores(found, model)
    monkeypatch.setattr(language, "SCORED_CELLS", 8)
    assert np.allclose(language.word_scores(found, model), whole, atol=1e-5)


def test_every_stage_keeps_clean_documents_and_their_columns(spark, documents, tokenizer, tmp_path, monkeypatch):
    import corpus_pipeline

    monkeypatch.setenv("TOKENIZER_DIR", tokenizer.rsplit("/", 1)[0])
    pick = random.Random(9)
    clean = [(100 + i, " ".join(f"w{pick.randrange(10**6)}" for _ in range(200))) for i in range(20)]
    spark.createDataFrame([("i", " ".join(clean[0][1].split()[5:40]))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([*clean, (200, clean[3][1]), *ODD], lang=lambda i: "xx")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns and {r["score"] for r in result.select("score").collect()} == {"x"}
            docs = result.checkpoint()
        kept[name] = {r["doc_id"] for r in result.collect()}
    ids = {i for i, _ in clean}
    assert kept["languages"] == ids | {200, 4, 5, None} and kept["near duplicates"] == kept["languages"] - {200}
    assert kept["benchmark passages"] == kept["near duplicates"] - {100}
    assert kept["token files"] <= kept["benchmark passages"]
    assert [stage(spark, docs.limit(0), str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
