"""Small, made-up tables through each operator, against plain versions or exact round trips."""

import base64
import collections
import gzip
import hashlib
import math
import os
import re
import textwrap
import time
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardspend.llm import (byte_pairs, licences, mixing, near_texts, near_vectors, personal_data, quality, token_files,
                           toxicity, warc)
from cardspend.llm.graph import components

PROSE = " ".join(f"word{i % 97} of{i % 13} line{i}" for i in range(60))
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b   c \n\n d\n e  ", "aaaa" * 300 + " x", "it's 123  \U0001f600 é́ \x00 \x1c z ",
             PROSE, PROSE, PROSE + " more", "x" * 5000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", f"s{i % 2}", i) for i, t in enumerate(ODD_TEXTS)] + [(None, PROSE, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long")


@pytest.fixture(scope="module")
def tokenizers_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_byte_pairs_equal_the_library_and_decode_to_the_text(documents, tokenizers_folder):
    ranks = byte_pairs.read_ranks(f"{tokenizers_folder}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    out = byte_pairs.encode(documents, ranks).withColumn("bytes", byte_pairs.decoder(ranks)("token_ids"))
    assert out.columns == ["doc_id", "lang", "source", "n", "token_ids", "bytes"]
    rows = {r.doc_id: r for r in out.collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert rows[i].token_ids == library.encode_ordinary(text or "")
        assert bytes(rows[i].bytes) == (text or "").encode()
    assert byte_pairs.encode(documents.limit(0), ranks).count() == 0


def test_token_files_give_back_all_ids_in_order(spark, documents, tokenizers_folder, tmp_folder):
    path = f"{tokenizers_folder}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as f:
        token_files.write(documents.where("doc_id is not null"), tmp_folder, f.read(), 2)
    library, at = Tokenizer.from_file(path), 0
    for row in sorted(token_files.read(spark, tmp_folder).collect()):
        assert row.start == at
        assert row.ids == library.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [2]
        at += len(row.ids)


def test_token_blocks_ascend_by_document(spark, tokenizers_folder, tmp_folder, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 300)
    rows = spark.range(500).selectExpr("id * 7 % 500 as doc_id", "repeat('some words ', int(id * 13 % 40)) as text").repartition(9)
    with open(f"{tokenizers_folder}/word_bpe_49k.json", encoding="utf-8") as f:
        token_files.write(rows, tmp_folder, f.read(), 2)
    files = sorted(os.listdir(f"{tmp_folder}/blocks"))
    blocks = [r for name in files if name.endswith(".parquet") for r in spark.read.parquet(f"{tmp_folder}/blocks/{name}").collect()]
    assert [i for r in blocks for i in r.doc_ids] == list(range(500))
    assert [r.starts[0] for r in blocks] == [sum(b.n_tokens for b in blocks[:i]) for i in range(len(blocks))]


def test_token_files_of_texts_with_every_separator(spark, tokenizers_folder, tmp_folder):
    # deliberately damaged text, made up for this test
    texts = ["".join(map(chr, range(1, 9))) + "abc def", "plain words", "", "a\x01b \x02"]
    path = f"{tokenizers_folder}/word_bpe_49k.json"
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    with open(path, encoding="utf-8") as f:
        token_files.write(rows, tmp_folder, f.read(), 2)
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r.ids for r in token_files.read(spark, tmp_folder).collect()}
    assert found == {i: library.encode(t, add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}


def test_words_are_merged_once_whatever_their_case_and_marks(tokenizers_folder):
    library, known = Tokenizer.from_file(f"{tokenizers_folder}/word_bpe_49k.json"), {}
    chunks = ["Straße", "(STRAßE),", "straße***", "", "don't", "x.'s", "'sally", "ÀÉ", "\u212aelvin", "E\u0301a", "H\u0331", "a1b2", "_a_", "漢字"]
    offsets, ids = token_files._encode_words(library, chunks, known)
    for chunk, start, stop in zip(chunks, offsets, offsets[1:]):
        assert ids[start:stop].tolist() == library.encode(chunk, add_special_tokens=False).ids
    assert set(known) == {"straße", "(", "),", "***", "àé", "_", "a"}


def test_block_decodes_from_every_checkpoint():
    ids = np.random.default_rng(1).zipf(1.3, 600_000) % 5000
    frequency = token_files.scaled(np.bincount(ids))
    symbols = np.repeat(np.arange(len(frequency), dtype=np.int32), frequency)
    payload, states, at = token_files.encode_block(ids, frequency)
    for checkpoint in range(len(at) // 8):
        found = token_files.decode_block(payload, states, at, len(ids), frequency, symbols, checkpoint)
        assert (found == ids[checkpoint * token_files.CHECKPOINT_STEPS * token_files.LANES:]).all()


def test_personal_data(spark):
    # all addresses and numbers are made up for this test
    text = "Mail a.b@mail.example.com, call (212) 555-0147 or +1 (974) 555-3436; 4111 1111 1111 1111, 10.0.0.300 and 10.0.0.30."
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "In 2016 we sold 1,200 of 15 kinds.")], "doc_id long, text string")
    found = {r.doc_id: [(text[s.start:s.end], s.kind, s.base) for s in r.spans] for r in personal_data.annotate(rows).collect()}
    assert found[1] == [("a.b@mail.example.com", "email", True), ("(212) 555-0147", "phone", False),
                        ("+1 (974) 555-3436", "phone", True), ("4111 1111 1111 1111", "card", True), ("10.0.0.30", "ip", True)]
    assert found[2] == found[3] == found[4] == []
    clean = personal_data.annotate(rows, redact=True).where("doc_id = 1").first().text
    assert clean.startswith("Mail <email>, call <phone> or <phone>; <card>,")


def test_personal_data_in_a_very_long_line(spark):
    # all numbers are made up for this test
    numbers = [f"(212) 555-{i:04d}" for i in range(100, 500)]
    text = ", ".join(numbers)
    row = personal_data.annotate(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [text[s.start:s.end] for s in row.spans] == numbers


def test_personal_data_in_a_long_list_takes_linear_time():
    # all addresses are made up for this test
    weights = personal_data.train(count=20, epochs=1)

    def seconds(n):
        text = "\n".join(f"user{i}@mail.example.com" for i in range(n))
        start = time.perf_counter()
        assert len(personal_data.find(text, weights)) == n
        return time.perf_counter() - start
    seconds(100)
    assert seconds(16_000) < 40 * seconds(1000)


def test_quality_counts_equal_a_plain_version(documents):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = collections.Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)

    twice = documents.unionAll(documents.select(F.col("doc_id") + 100, F.concat_ws("\n", "text", "text"), "lang", "source", "n"))
    for r in quality.judge(twice).collect():
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == plain(r.text)


def test_quality_removes_bad_lines_and_rejects_what_loses_too_much(spark):
    menu = "Home | News | Sport | Log in | Sign up"
    rows = spark.createDataFrame([(1, f"{PROSE}\n{menu}"), (2, "\n".join(f"Home{i} | News{i} | Sport{i} | Login{i}" for i in range(30)))], "doc_id long, text string")
    out = {r.doc_id: r for r in quality.judge(rows).collect()}
    assert out[1].kept and out[1].clean_text == PROSE
    assert not out[2].kept and not out[2].base_failed


def test_quality_removes_menus_and_keeps_headings_and_short_prose(spark):
    items = ["Home", "World News", "Contact", "About our company", "Sport", "Weather", "Travel", "Jobs", "Cars", "Homes", "Food",
             "Music", "Film", "Books", "Games", "Science", "Health", "Money", "Style", "Opinion", "Archive"]
    prose = f"A heading\n\nIts subheading\n\n{PROSE}\nHe said no.\nShe left.\n\"Why?\"\nNobody knew.\nThe and/or rule of 12/05/2016\n\nThe end"
    menus = ["\n".join(items), "\n\n".join(items), " / ".join(items), "/".join(items), " \u00b7 ".join(items), "\r\n".join(items)]
    rows = [(i, menu) for i, menu in enumerate(menus)] + [(10 + i, f"{menu}\n{PROSE}.") for i, menu in enumerate(menus)] + [(20, prose)]
    out = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(len(menus)):
        assert not out[i].kept and out[i].clean_text == ""
        assert out[10 + i].clean_text == f"{PROSE}."
    assert out[20].kept and out[20].clean_text == prose


def test_quality_keeps_poems_lists_and_code(spark):
    # made up for this test
    poem = "\n".join(["The river bends", "beneath the hill", "a heron stands", "and all is still", "", "The evening comes",
                      "with amber light", "we carry home", "the coming night"])
    ingredients = "\n".join(["two eggs", "a cup of flour", "some butter", "salt", "brown sugar", "baking powder", "vanilla", "a little milk", "oats", "honey", "one ripe banana"])
    code = "\n".join(["def total(rows):", "    result = 0", "    for row in rows:", "        value = row.price", "        result += value",
                      "    return result", "", "def mean(rows):", "    n = len(rows)", "    return total(rows) / n"])
    texts = [poem, ingredients, code]
    out = {r.doc_id: r for r in quality.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        assert out[i].kept and out[i].clean_text == text


def test_near_texts_equal_brute_force(spark, documents):
    rng = np.random.default_rng(2)
    texts = []
    for _ in range(40):
        base = [f"w{x}" for x in rng.integers(5000, size=150)]
        for _ in range(4):
            copy = list(base)
            for at in rng.integers(150, size=rng.integers(0, 7)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(t.split()[i:i + 5]) for i in range(146)} for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    out = {r.doc_id: r for r in near_texts.classes(rows).collect()}
    assert [out[i].n_links for i in range(len(texts))] == links
    odd = near_texts.classes(documents).toPandas()
    assert len(odd) == documents.count()
    assert set(odd[odd.class_id == 8].doc_id.dropna()) == {8, 9, 10}
    assert near_texts.keep_one(documents).where("text like 'word0%'").count() == 1
    assert near_texts.classes(documents.limit(0)).count() == 0


def test_near_texts_hold_few_megabytes_at_a_time():
    text = "some words of a text that is as long as this one " * 20_000  # about 1 MB
    rows = [pa.record_batch({"doc_id": [i], "text": [text], "text_hash": [i]}) for i in range(12)]
    assert [b.num_rows for b in near_texts._signed(iter(rows))] == [4, 4, 4]


@pytest.mark.parametrize("n_words", [1, 2, 3, 4])
def test_shingles_of_a_single_short_text(n_words):
    sets = near_texts.shingle_sets(pa.chunked_array([[" ".join("abcd"[:n_words])]]))
    assert [len(s) for s in sets] == [1]


def test_near_texts_of_a_single_short_row(spark):
    row = near_texts.classes(spark.createDataFrame([(7, "two words")], "doc_id long, text string")).first()
    assert (row.class_id, row.n_links, row.kept) == (7, 0, True)


def test_mixing_reaches_the_weights_and_repeats_itself(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"),
                                    F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("source"))
    out = mixing.mix(rows, {"a": 3.0, None: 1.0})
    n = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert set(n) == {"a", None} and n["a"] / n[None] == pytest.approx(3, rel=0.1)
    assert out.exceptAll(mixing.mix(rows, {"a": 3.0, None: 1.0})).isEmpty()


@pytest.mark.parametrize("rate", [0.3, 4.0, 499.0, 501.0, 2000.0, 1e6])
def test_poisson_inverts_the_distribution(spark, rate):
    shares = [0.001, 0.2, 0.5, 0.9, 0.999]
    rows = spark.createDataFrame([(u, rate) for u in shares], "u double, rate double")
    found = {r.u: r.n for r in rows.select("u", mixing.poisson(F.col("rate"), F.col("u")).alias("n")).collect()}
    counts = np.arange(int(rate + 12 * rate ** 0.5 + 30))
    log_terms = counts * math.log(rate) - rate - np.concatenate([[0], np.cumsum(np.log(counts[1:]))])
    below = np.exp(log_terms).cumsum()
    assert [found[u] for u in shares] == [int(np.searchsorted(below, u, side="right")) for u in shares]


def test_mixing_keeps_columns_of_any_name(spark):
    rows = spark.range(50).selectExpr("id as doc_id", "'text' as text", "'a' as source", "id as rate", "1 as copies", "id as document")
    out = mixing.mix(rows, {"a": 1.0})
    assert out.columns == [*rows.columns, "copy"]
    assert out.where("rate <> doc_id or document <> doc_id or copies <> 1").isEmpty() and not out.isEmpty()
    assert mixing.mix(rows.limit(0)).isEmpty()


def test_licences(spark):
    rows = spark.createDataFrame([(1, "RELEASED under the MIT Licence!"), (2, f"{PROSE}\nLicensed under CC BY-NC 4.0."), (3, None), (4, PROSE)],
                                 "doc_id long, text string")
    found = licences.scan(rows, licences.known_licences(spark)).distinct().collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (2, "CC-BY-NC-4.0")}


def test_licences_are_found_whatever_their_line_breaks(spark):
    # the copyright holders are made up for this test
    with resources.files("cardspend.llm").joinpath("licence_texts/MIT.txt").open(encoding="utf-8") as f:
        mit = f.read().split("\n---\n")[0]
    body = mit[mit.index("Permission is hereby"):]
    one_line = " ".join(f"Copyright (c) 2020 Ann Example {body}".split())
    texts = [one_line, f"MIT License {one_line}", one_line.replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS"),
             f"Copyright 2019-2021 Ann Example\nand Bob Example\n\n{body}", *("\n".join(textwrap.wrap(one_line, w)) for w in (24, 50, 72))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.scan(rows, licences.known_licences(spark)).where("line = 0").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, "MIT") for i in range(len(texts))]


def test_whole_licence_texts_are_found_whatever_their_line_breaks_and_case(spark):
    rows = []
    for name in ("Apache-2.0", "CC-BY-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0"):
        file = resources.files("cardspend.llm").joinpath(f"licence_texts/{name}.txt")
        text = max(file.read_text("utf-8").split("\n---\n"), key=len)
        assert len(text) > 5000
        words = text.split()
        short = text.partition("END OF TERMS AND CONDITIONS")
        rows += [(name, t) for t in (text, text.upper(), " ".join(words), "\n".join(textwrap.wrap(" ".join(words), 50, break_long_words=False)), short[0] + short[1])]
    documents = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, name string, text string")
    found = licences.scan(documents, licences.known_licences(spark)).where("line = 0").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, name) for i, (name, _) in enumerate(rows)]


def test_web_archives_round_trip(spark, tmp_folder):
    long = "<p>" + "long page " * 200
    rows = [(1, "http://a.example/", long), (2, "http://b.example/", long), (3, None, "short"), (4, "http://c.example/", "short"), (5, "http://d.example/", None)]
    warc.register(spark)
    warc.records(spark.createDataFrame(rows, "page_id long, url string, html string")).write.format("warc") \
        .mode("append").option("path", tmp_folder).save()
    read = spark.read.format("warc").option("path", tmp_folder).load()
    out = {r.page_id: r for r in read.collect()}
    assert (out[1].record_type, out[1].refers_to, out[1].payload, out[1].payload_bytes) == ("revisit", 2, None, len(long))
    assert {i: bytes(out[i].payload).decode() for i in (2, 3, 4, 5)} == {2: long, 3: "short", 4: "short", 5: ""}
    assert [r.page_id for r in read.where("record_type = 'revisit'").collect()] == [1]


def test_ordinary_web_archives_are_read(spark, tmp_folder):
    # made-up records, as other tools write them
    def record(kind, block, **headers):
        lines = [f"WARC-Type: {kind}", f"Content-Length: {len(block)}", *(f"{k.replace('_', '-')}: {v}" for k, v in headers.items())]
        return b"WARC/1.0\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packed = gzip.compress(b"<p>packed")
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n" \
        + b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    plain = b"HTTP/1.1 200 OK\r\n\r\n<p>plain"
    http = {"Content_Type": "application/http; msgtype=response"}
    records = [record("warcinfo", b"software: test"), record("request", b"GET / HTTP/1.1\r\n\r\n", Content_Type="application/http"),
               record("response", chunked, WARC_Target_URI="<http://a.example/>", **http),
               record("response", plain, warc_target_uri="http://b.example/", WARC_Payload_Digest="sha1:" + "A" * 32, **http),
               record("resource", b"text" * 50_000, WARC_Target_URI="http://c.example/")]
    files = {"a.warc": b"".join(records), "b.warc.gz": b"".join(map(gzip.compress, records)), "c.warc.gz": gzip.compress(b"".join(records))}
    for name, content in files.items():
        with open(f"{tmp_folder}/{name}", "wb") as f:
            f.write(content)
    warc.register(spark)
    read = spark.read.format("warc").option("path", tmp_folder).load()
    found = collections.Counter((r.record_type, r.url, r.payload_digest, r.payload and bytes(r.payload)) for r in read.collect())
    assert found == {("warcinfo", None, None, None): 3, ("request", None, None, None): 3,
                     ("response", "http://a.example/", None, b"<p>packed"): 3,
                     ("response", "http://b.example/", "00" * 20, b"<p>plain"): 3, ("resource", "http://c.example/", None, b"text" * 50_000): 3}
    assert read.where("record_type = 'resource'").count() == 3
    headers = spark.read.format("warc").option("path", tmp_folder).option("payload", "false").load()
    assert headers.where("payload is null").count() == 15


def test_written_archives_follow_the_standard(spark, tmp_folder):
    warc.register(spark)
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>a page")], "page_id long, url string, html string")
    warc.records(pages).coalesce(1).write.format("warc").mode("append").option("path", tmp_folder).save()
    name, = [f for f in os.listdir(tmp_folder) if f.endswith(".warc.gz")]
    with gzip.open(f"{tmp_folder}/{name}") as f:  # any gzip reader opens it
        head, http, body = f.read().removesuffix(b"\r\n\r\n").split(b"\r\n\r\n")
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    assert body == b"<p>a page" and f"WARC-Payload-Digest: sha1:{digest}" in head.decode().split("\r\n")


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(60, 16)), 5, axis=0) + 0.12 * rng.normal(size=(300, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0])]
    out = {r.vec_id: r for r in near_vectors.classes(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([out[i].n_links for i in range(300)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(out[i].n_links == 0 and out[i].kept for i in range(1000, 1004))


def test_copies_of_vectors_count_as_links(spark):
    near, far = [1.0, 0.1, 0.0], [0.0, 0.0, 1.0]
    rows = [(i, near) for i in range(5, 3000)] + [(3, [1.0, 0.0, 0.0]), (1, far), (2, far), (0, None), (4, [1.0])]
    out = near_vectors.classes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = {tuple(r)[:-1]: r.n for r in out.groupBy("n_links", "component_id").agg(F.count("*").alias("n")).collect()}
    assert found == {(2995, 3): 2996, (1, 1): 2, (0, 0): 1, (0, 4): 1}
    only_copies = near_vectors.classes(spark.createDataFrame([(2, far), (1, far)], "vec_id long, embedding array<double>"))
    assert sorted(tuple(r) for r in only_copies.collect()) == [(1, 1, 1, True), (2, 1, 1, False)]
    assert near_vectors.classes(out.select("vec_id", F.array(F.lit(1.0)).alias("embedding")).limit(0)).isEmpty()


def test_toxicity_ranks_toxic_texts_higher():
    rng = np.random.default_rng(4)
    # "vile" stands for any insult
    text = lambda toxic: " ".join(f"w{x}" for x in rng.integers(400, size=40)) + (" vile" if toxic else "")
    buckets = lambda texts: (lambda o, b: [b[o[i]:o[i + 1]] for i in range(len(texts))])(*toxicity.features(pa.chunked_array([texts])))
    model = toxicity.fit(buckets([text(True) for _ in range(200)]), buckets([text(i % 10 == 0) for i in range(1000)]), 0.1)
    score = lambda texts: [toxicity.sigmoid(model[b].sum() + model[0]) for b in buckets(texts)]
    assert min(score([text(True) for _ in range(50)])) > 0.5 > max(score([text(False) for _ in range(50)] + ["", None]))


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(chain.unionAll(spark.createDataFrame([(900, 901), (5, None)], "a long, b long")))
    assert sorted(found.groupBy("component").count().collect()) == [(0, 201), (900, 2)]
