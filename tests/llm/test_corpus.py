"""Operators that compare or combine documents, against plain Python."""

import gzip
import random
import re
import zlib

import numpy as np
import pytest

from situs.llm import archives, contamination, mixing, near_duplicates, repeated_passages, token_records

ODD = [(9001, None), (9002, ""), (9003, " \n"), (9004, "one"), (9005, "one"), (None, "no id here")]


def _corpus(seed, n=120, size=60):
    """Random texts, some of which share passages, are copies, or differ in one word."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["the", "of"] * 60
    passage = pick.choices(words, k=25)
    rows = []
    for i in range(n):
        text = pick.choices(words, k=pick.randrange(1, size * 2))
        if i % 5 == 1:
            text[3:3] = passage
        if i % 7 == 2 and rows:
            text = rows[-1][1].split(" ")
            text[len(text) // 2] = "changed"
        if i % 11 == 3:
            text = rows[0][1].split(" ")
        rows.append((i, " ".join(text)))
    return rows


def test_repeated_passages(documents):
    rows = _corpus(1)
    docs = documents([*rows, *ODD, (500, "x " * 400), (501, "x " * 20)])
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    first = {}
    for i, text in [*rows, (500, "x " * 400), (501, "x " * 20)]:
        words = text.split()
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        assert found[i]["n_removed"] == len(gone)
        assert found[i]["kept"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert len(found) == len(rows) + len(ODD) + 2 and found[None]["kept"] == "no id here"


def test_stretches_of_one_anchor_that_exceed_a_block(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 500)
    batch = repeated_passages.pa.RecordBatch.from_pydict(
        {"anchor": [7] * 40, "id": range(40), "start": [0] * 40, "words": [b" ".join([b"a%d" % (i % 3)] * 14) for i in range(40)]}
    )
    found = [r for b in repeated_passages._search_shard(iter([batch])) for r in b.to_pylist()]
    assert sorted(r["id"] for r in found) == list(range(3, 40)) and all(r["end"] == 14 for r in found)


def test_near_duplicate_classes(documents):
    rows = _corpus(2, size=120)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents([*rows, *ODD])).collect()}
    shingles = {i: {tuple(t.split()[k : k + 5]) for k in range(max(1, len(t.split()) - 4))} for i, t in rows}
    expected = {i: i for i, _ in rows}
    for a, _ in rows:
        for b in range(a):
            if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                old, new = max(expected[a], expected[b]), min(expected[a], expected[b])
                expected = {i: new if c == old else c for i, c in expected.items()}
    differing = [i for i in expected if found[i] != expected[i]]
    assert len(differing) <= 2  # pairs close to the threshold weigh a little differently
    assert found[9001] == 9001 and found[9005] == 9004 and None not in found


def test_edited_copies_of_one_text_are_one_class(documents):
    # Copies are similar to the original, but not to one another.
    text = [f"t{k}" for k in range(80)]
    rows = [(0, " ".join(text)), *((1 + i, " ".join([*text[: i % 80], f"new{i}", *text[i % 80 + 1 :]])) for i in range(100))]
    found = near_duplicates.near_duplicate_classes(documents([*rows, *((1000 + i, t) for i, t in _corpus(6))])).collect()
    assert {r["class_id"] for r in found if r["doc_id"] <= 100} == {0}


def test_versions_of_a_text_are_one_class(documents, monkeypatch):
    # Each version is similar to the next one only, so no single text links them all.
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 3)
    words = [f"t{k}" for k in range(80)]
    rows = []
    for i in range(40):
        words[i * 7 % 80] = f"new{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicate_classes(documents([*rows, *((1000 + i, t) for i, t in _corpus(6))])).collect()
    assert {r["class_id"] for r in found if r["doc_id"] < 40} == {0}


def test_first_of_each_class_keeps_rows_without_an_id(documents):
    kept = near_duplicates.first_of_each_class(documents([*ODD, (None, "no id here")])).collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 0, 9001, 9002, 9003, 9004]


def test_contamination(spark, documents):
    rows = _corpus(3)
    items = [(f"i{k}", " ".join(rows[k][1].split()[2:30])) for k in range(0, 60, 7)] + [("short", "the w5"), ("none", "?"), ("null", None)]
    items += [("again", items[1][1].upper())]
    found = contamination.find_contamination(documents([*rows, *ODD]), spark.createDataFrame(items, "item_id string, text string"))
    found = {r["doc_id"]: r for r in found.collect()}
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for i, text in rows:
        words, hit, holds = cut(text), set(), set()
        for name, item in items:
            item = cut(item)
            size = min(10, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    holds.add(name)
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(words), len(hit), sorted(holds))
    empty = spark.createDataFrame([], "item_id string, text string")
    assert contamination.without_contaminated(documents(ODD), empty).count() == len(ODD)


def test_mix_reaches_its_targets(documents):
    rows = _corpus(4, n=300)
    docs = documents([*rows, *ODD], source=lambda i: None if i is None or i % 5 == 4 else f"s{i % 5}")
    found = mixing.mix_sizes(docs).toPandas()
    assert len(found) == len(rows) + len(ODD) and (found["taken"] <= 2 * found["size"]).all()
    total = found["size"].sum()
    by_target = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert abs(by_target["target"].sum() - 1.5 * total) < 1e-6 * total
    assert ((by_target["taken"] - by_target["target"]).abs() <= mixing.BLOCK).all()
    texts = mixing.mix_documents(docs)
    assert texts.columns == docs.columns
    taken = texts.toPandas().groupby("doc_id")["text"].apply(lambda t: sum(len(x.split()) for x in t))
    assert (taken == found.dropna().set_index("doc_id")["taken"].reindex(taken.index)).all()
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_sources_without_words_get_no_share(documents):
    rows = [*_corpus(4, n=40), *((5000 + k, t) for k, t in enumerate([None, "", " \n"]))]
    docs = documents(rows, source=lambda i: "empty" if i >= 5000 else f"s{i % 2}")
    found = {r["doc_id"]: r for r in mixing.mix_sizes(docs).collect()}
    assert len(found) == len(rows) and all((found[i]["target"], found[i]["taken"]) == (0, 0) for i in (5000, 5001, 5002))
    assert sum(r["taken"] for r in found.values()) > 0 and any(len(r["shards"]) > 1 for r in found.values())
    assert {r["taken"] for r in mixing.mix_sizes(docs.where("doc_id >= 5000")).collect()} == {0}


def test_token_records_round_trip(documents, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    white = [(2000 + k, t) for k, t in enumerate(["a  b", " a b", "a \nb", "x\n y", "\n", "a.\nthe w12", "a b ", "\r\n the", "don't\tthe", "one <|end|> two", "a<|end|>"])]
    rows = [*_corpus(5), *white, *((i, t) for i, t in ODD if i)]
    files = token_records.write_records(documents(rows), f"file://{tmp_path}/tokens", tokenizer)
    found = {r["id"]: r for r in token_records.read_records(files).collect()}
    start = 0
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, token_records.END_ID]
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(found[i]["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_records_by_offset_and_damage(tmp_path):
    path = tmp_path / "x.records"
    path.write_bytes(token_records.frame(b"first") + token_records.frame(b"second"))
    with open(path, "rb") as file:
        file.seek(len(token_records.frame(b"first")))
        assert token_records.read_record(file) == b"second" and token_records.read_record(file) is None
    path.write_bytes(token_records.frame(b"first").replace(b"f", b"g"))
    with open(path, "rb") as file, pytest.raises(ValueError):
        token_records.read_record(file)


def _arc(version, url, payload):
    content = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    names = b"%d 0 x\nURL IP-address Archive-date Content-type Archive-length\n" % version
    more = b" 200 - - 0 f" if version == 2 else b""
    head = b"filedesc://f 0.0.0.0 20010203040506 text/plain%s %d\n%s\n" % (more, len(names), names)
    return head + b"%s 192.0.2.1 20010203040506 text/html%s %d\n%s\n" % (url, more, len(content), content)


def test_archives_become_warc_files(spark, tmp_path):
    payloads = {1: b"a", 2: b"", 3: b"a\n\nb", 4: b"a", 5: b"", 6: "é".encode() * 1000}
    rows = [(k, bytearray(_arc(1 + k % 2, b"http://x.example/%d" % k, p))) for k, p in payloads.items()] + [(7, None)]
    files = archives.convert_archives(spark.createDataFrame(rows, "key long, archive binary"), f"file://{tmp_path}/warc")
    found = {r["key"]: r for r in archives.read_warc_files(files).collect()}
    assert {k: (r["payload_bytes"], r["payload_digest"]) for k, r in found.items()} == {k: (len(p), archives.sha1(p)) for k, p in payloads.items()}
    assert {k: r["refers_to"] for k, r in found.items()} == {1: None, 2: None, 3: None, 4: 1, 5: 2, 6: None}
    assert found[4]["record_type"] == "revisit" and found[1]["date"] == "2001-02-03T04:05:06Z"
    raw = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("*.warc.gz"))
    assert raw.count(b"WARC/1.1\r\n") == 6
    with pytest.raises(ValueError):
        list(archives.arc_records(_arc(1, b"http://x.example/", b"abc")[:-3]))
