"""Packing, sharding, URL rules and web archives: exact round trips and plain Python."""

import hashlib
import os
import random
import zipfile
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from keytally.llm.packing import pack, word_tokenizer
from keytally.llm.sharding import EIGHT_SHARDS, NINE_SHARDS, assign_shards
from keytally.llm.url_rules import judge_urls, rule_table
from keytally.llm.web_archives import read_records, with_record_types, write_archives

TEXTS = ["Hello, World! it's", None, "", "É é İ ß ﬁ — <|endoftext|> áb", "x" * 5000, "one two " * 9000, "Hello, World! it's"]


@settings(max_examples=300, deadline=None)
@given(text=st.text())
def test_word_by_word_ids_equal_whole_text(tokenizer_file, text):
    text = text.encode("utf-8", "ignore").decode()
    tokenizer = word_tokenizer(tokenizer_file)
    want = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(tokenizer.ids(text.encode()), "<u4").tolist() == want


def test_packed_pieces_rebuild_every_text(spark, tokenizer_file):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, task int")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs.repartition(3), tokenizer_file, end_id=2, length=64).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(bytes(r.ids), "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    encode = word_tokenizer(tokenizer_file).tokenizer.encode
    for i, text in enumerate(TEXTS):
        ids = [x for _, part in sorted(pieces[i]) for x in part]
        assert ids == encode(text or "", add_special_tokens=False).ids + [2]
    for k, parts in sequences.items():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or k == max(sequences)
    assert pack(docs.limit(0), tokenizer_file).count() == 0


def test_shards_follow_the_law(spark):
    rows = [(i, "text" * (i % 5), 0) for i in range(8000)] + [(None, None, 0), (5, "text", 0), (5, "text", 0)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int"), EIGHT_SHARDS,
                        NINE_SHARDS).collect()
    slots, where = defaultdict(list), {}
    for r in got:
        slots[r.shard].append(r.slot)
        assert where.setdefault(r.doc_id, r.shard) == r.shard
        assert r.grown_shard in (r.shard, 8)
    assert len(got) == len(rows) and set(slots) == set(range(8))
    for places in slots.values():
        assert sorted(places) == list(range(len(places))) and abs(len(places) - 1000) < 150


def test_url_rules(spark):
    rules = rule_table(spark, [("net/", "block"), ("example.net/en/", "allow")], [("casino", "block"), ("a*z", "block")])
    cases = {"http://x.NET/a": ("net/", "block"), "http://example.net/en/1": ("example.net/en/", "allow"),
             "http://notexample.net/en/1": ("net/", "block"), "http://x.net": (None, "allow"),
             "http://casino.org/": (None, "block"), "http://casinos.org/": (None, "allow"),
             "http://b.org/a-1-z": (None, "block"), "no scheme casino": (None, "allow"), None: (None, "allow"),
             "://Host?x": (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, 1, 2) for u in [*cases, *cases]], "url string, rule int, token int")
    got = judge_urls(pages, rules).collect()
    assert len(got) == 2 * len(cases) and all((r.rule, r.verdict) == cases[r.url] and r.token == 2 for r in got)
    assert {r.host for r in got if r.url == "http://x.NET/a"} == {"x.net"}


def test_archives_round_trip(spark, tmp_out):
    draw = random.Random(5)
    long = "".join(chr(draw.randrange(0x20, 0x2000)) for _ in range(2000))
    pages = [(1, "http://a/", long), (2, None, long), (3, "http://b/ \r\nq", "small"), (4, "u", "small"), (5, "u", None),
             (6, "u", ""), (None, "u", "x"), (7, "u", "\r\n\r\n" * 600)]
    frame = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, archive string")
    archives = write_archives(with_record_types(frame), f"{tmp_out}/zips")
    got = {r.page_id: r for r in read_records(archives).collect()}
    for i, _, html in pages:
        raw, r = (html or "").encode(), got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert r.payload is None if i == 1 else bytes(r.payload) == raw
    assert (got[1].record_type, got[1].refers_to, got[2].record_type) == ("revisit", 2, "response")
    for name in os.listdir(f"{tmp_out}/zips"):
        assert zipfile.ZipFile(f"{tmp_out}/zips/{name}").testzip() is None
    assert read_records(archives.limit(0)).count() == 0
