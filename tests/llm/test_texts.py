"""Operators that look at each text on its own, against plain Python."""

import random
import re

import numpy as np
import pyarrow as pa

from situs.llm import language, private_data, quality, secret_scan
from situs.llm.boosting import fit_trees

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "123 !!"), (4, "123 !!"), (None, "word"), (5, "long " * 30000)]


def _texts(words, n, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=40)) for _ in range(n)]


def test_languages_of_whole_and_mixed_texts(documents):
    english, german = "the house and that thing with when".split(), "das haus und dieser zug nicht schön".split()
    rows = [*enumerate(_texts(english, 30, 1)), *enumerate(_texts(german, 30, 2), 30)]
    model = language.fit_languages(documents(rows, lang=lambda i: "en" if i < 30 else "de"))
    mixed = " ".join(["that thing and the house with " * 5, "und dieser zug nicht das haus " * 9])
    odd = documents([*ODD, (7, _texts(english, 1, 3)[0]), (8, mixed)])
    found = language.identify_languages(odd, model).collect()
    assert len(found) == len(ODD) + 2 and odd.columns == [c for c in found[0].asDict() if not c.startswith("lang_")][:5] + ["score"]
    by_id = {r["doc_id"]: r for r in found}
    assert all(by_id[i]["lang_pred"] == "und" and by_id[i]["score"] == 0 for i in (1, 2, 3, 4))
    assert by_id[7]["lang_pred"] == "en" and by_id[8]["lang_pred"] == "de"
    first, second = by_id[8]["lang_spans"]
    assert (first["lang"], second["lang"]) == ("en", "de") and mixed[second["start"] :].startswith("und")


def test_no_languages_without_training_texts(documents):
    model = language.fit_languages(documents([(1, "word")]))
    assert [r["lang_pred"] for r in language.identify_languages(documents([(1, "word")]), model).collect()] == ["und"]


def _plain_spans(text):
    def digits(s):
        return re.sub("[^0-9]", "", s)

    formats = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and private_data.luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, (p, ok) in enumerate(formats) for m in re.finditer(p, text) if ok(m[0])]


def test_fixed_formats_match_plain_expressions():
    pick = random.Random(5)
    parts = ["a@b", "@", ".c.d", "x.y", "+", "1", "23", "4111111111111111", "4111 1111-1111 1111", " ", ".", "-", "(", "255", "é", "+49 30 123456"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=12))
        assert private_data.fixed_spans(text) == _plain_spans(text), text


def test_context_finds_identifiers_of_unknown_format(documents):
    known = [(i, f"please write to contact address user{i}@mail.example today {i}") for i in range(40)]
    hidden = (90, "please write to contact address user123456(at)mail today")
    rows = documents([*known, hidden, *ODD, (91, "the year 20240101 went by")])
    found = {r["doc_id"]: r for r in private_data.find_private_data(rows).collect()}
    assert len(found[90]["fixed"]) == 0 and [s["kind"] for s in found[90]["spans"]] == [0]
    assert not found[91]["spans"] and not found[1]["spans"] and len(found[3]["fixed"]) == 0


def test_context_finds_numbers_in_spaced_groups(documents):
    # All numbers are made up for this test.
    known = [(i, f"please call my phone number +49 30 1234{i:03d} today") for i in range(60)]
    hidden = ["020 7946 0958", "06 12 34 56 78", "(509) 555-6973"]
    rows = documents([*known, *((100 + i, f"please call my phone number {n} today") for i, n in enumerate(hidden)), (200, "from 12 to 34 56 78 90 people")])
    found = {r["doc_id"]: r for r in private_data.find_private_data(rows).collect()}
    for i, number in enumerate(hidden):
        assert [(s["kind"], s["start"], s["end"]) for s in found[100 + i]["spans"]] == [(3, 28, 28 + len(number))]
    assert not found[200]["spans"]


def test_statistics_match_plain_counts():
    pick = random.Random(6)
    texts = [None, "", "a\na\n\n a", *("".join(pick.choices(["a ", "b ", "é#\n", "c\t", "|d "], k=60)) for _ in range(50))]
    got = quality.statistics(pa.array(texts))
    for k, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(repeated))
        assert tuple(got[c][k] for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words")) == expected
    assert got["n_dup_lines"][2] == 1


def test_quality_keeps_good_texts(spark, documents):
    pick = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    rows = [(i, " ".join(w + ("###" if i % 2 else "") for w in pick.choices(words, k=80))) for i in range(200)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(150)], "doc_id long, quality int")
    trees = quality.fit_quality(documents(rows), labels)
    found = {r["doc_id"]: r for r in quality.judge_quality(documents([*rows[150:], (900, None)]), trees).collect()}
    assert all(found[i]["kept"] == (i % 2 == 0) for i in range(150, 200)) and not found[900]["kept"]
    assert quality.judge_quality(documents(rows[:3]), quality.fit_quality(documents(rows), labels.limit(0))).where("kept").count() == 3


def test_trees_respect_directions():
    pick = np.random.default_rng(8)
    rows = pick.random((2000, 2))
    labels = (rows[:, 0] + pick.normal(0, 0.5, 2000) > 0.5).astype(float)
    trees = fit_trees(rows, labels, np.array([1, 0]))
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], axis=1)
    score = trees.score(line)
    assert (np.diff(score) >= -1e-12).all() and score[-1] > score[0]


def test_secrets_are_told_from_numbers(documents):
    # The keys below are random letters and digits, made for this test.
    pick = random.Random(9)
    key = lambda: "".join(pick.choices("0123456789abcdef", k=40))
    rows = [(i, f'some words token = "{key()}" more words') for i in range(60)]
    rows += [(100 + i, f"some words call 4{pick.randrange(10**15):015d} more words user{i}.1@mail.example") for i in range(60)]
    docs = documents([*rows, *ODD])
    candidates = secret_scan.find_candidates(docs, path="source")
    triples = secret_scan.frequent_triples(docs)
    forest = secret_scan.fit_forest(secret_scan.label_by_format(candidates), triples)
    found = secret_scan.scan_secrets(candidates, forest, triples).collect()
    assert len(found) == 180 and all(r["secret"] == (r["id"] < 60) for r in found)
    assert secret_scan.fit_forest(secret_scan.label_by_format(candidates.where("id < 60")), triples) is None


def test_values_after_a_name_are_judged(documents):
    # The passwords and keys below are made up for this test.
    pick = random.Random(10)
    short = lambda: "".join(pick.choices("abcdefgh", k=5)) + str(pick.randrange(10, 99))
    plain = lambda: "".join(pick.choices("aeinorst", k=6))
    rows = [(i, f"set password = {short()} and the secret {plain()} stays") for i in range(60)]
    rows += [(100, "set password = hunter2 and go"), (101, "set secret = correct-horse-battery and go"), (102, "token:x9 'password': 'ab' passwd=é"), (103, "and the secret garden stays")]
    docs = documents([*rows, *ODD])
    candidates = secret_scan.find_candidates(docs)
    triples = secret_scan.frequent_triples(docs)
    forest = secret_scan.fit_forest(secret_scan.label_by_format(candidates), triples)
    found = {(r["id"], r["value"]): r["secret"] for r in secret_scan.scan_secrets(candidates, forest, triples).collect()}
    assert found[100, "hunter2"] and found[101, "correct-horse-battery"] and not found[103, "garden"]
    assert {v for i, v in found if i == 102} == {"x9", "ab", "é"}


def test_repeated_findings_do_not_fill_the_training_rows(spark, monkeypatch):
    # The keys below are made up for this test.
    monkeypatch.setattr(secret_scan, "TRAINING_FINDINGS", 20)
    for often in (0.0, 1.0):
        rows = [("", "4000111122223333", "", "call", "now", often)] * 300 + [("", f"c0ffee{i:010d}", "", "token =", f"n{i}", often) for i in range(300)]
        rows += [("", f"ab12cd34ef{i}", "", "x", "y", 1 - often) for i in range(3)]
        findings = spark.createDataFrame(rows, "path string, value string, name string, before string, after string, label double")
        assert secret_scan.fit_forest(findings, ["abc"]) is not None


def test_frequent_triples_come_from_all_texts(documents, monkeypatch):
    monkeypatch.setattr(secret_scan, "DICTIONARY_TRIPLES", 1)
    rows = [(i, "abc" if i % 2 else "xyz") for i in range(3000)]
    assert secret_scan.frequent_triples(documents([*rows, (None, "xyz"), (None, None)])) == ["xyz"]
    assert secret_scan.frequent_triples(documents([*rows, (None, "abc"), (None, None)])) == ["abc"]
