"""Packing, mixing, sharding, languages, chats, archives and rollups over small rows made up here."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlake.llm import chat, language, mixing, packing, rollups, sharding, warc
from churnlake.llm.queries import word_tokenizer_path
from churnlake.llm.tokens import WordTokenizer

WORDS = WordTokenizer(word_tokenizer_path())


def whole_ids(text):
    return WORDS.tokenizer.encode(text, add_special_tokens=False).ids


def fewest_sequences(lengths, capacity):
    """Exact answer by trying every set that can share a sequence with the first piece."""
    if not lengths:
        return 0
    first, rest = lengths[0], list(range(1, len(lengths)))
    return 1 + min(fewest_sequences([lengths[i] for i in rest if i not in pick], capacity)
                   for n in range(len(rest) + 1) for pick in combinations(rest, n)
                   if first + sum(lengths[i] for i in pick) <= capacity)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=8))
def test_packing_is_optimal(lengths):
    packed = packing.pack(lengths, 20)
    assert sorted(x for seq in packed for x in seq) == sorted(lengths)
    assert all(sum(seq) <= 20 for seq in packed)
    assert len(packed) == fewest_sequences(lengths, 20)


def test_search_beats_best_fit():
    lengths = [6, 6, 5, 5, 5, 4, 4, 4, 3, 2, 2, 2, 2]
    for capacity in range(8, 16):
        assert len(packing.pack(lengths, capacity)) <= len(packing.best_fit(lengths, capacity))
    hard = [44, 24, 24, 22, 21, 17, 8, 8, 6, 6]
    assert len(packing.best_fit(hard, 61)) == 4 and len(packing.pack(hard, 61)) == 3


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(codec="utf-8"), max_size=60) | st.text(" \t\nAb'sΣéé<|>1.", max_size=60)
       | st.text(st.characters(max_codepoint=0x17F), max_size=30))
def test_tokens_equal_those_of_the_whole_text(text):
    assert WORDS.ids(text) == np.array(whole_ids(text), "<u4").tobytes()


def test_packed_sequences(spark):
    texts = [None, "", "a b c", "word " * 10_000, "a b c", *("x " * n for n in range(1, 200, 7))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.packed_sequences(docs, word_tokenizer_path(), capacity=256, group_pieces=30).collect()
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for spans in places.values():
        end = 0
        for at, length in sorted(spans):
            assert at == end
            end += length
        assert end <= 256
    for doc, text in enumerate(texts):
        ids = np.array([*whole_ids(text or ""), 1], "<u4")
        own = sorted(pieces[doc], key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 256))
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
    assert packing.packed_sequences(docs.limit(0), word_tokenizer_path()).collect() == []


def plain_targets(sizes, weights, share):
    """Share out the budget again and again until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), share * sum(sizes.values())
    while True:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full


def test_mixture(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["b", "a", "a", "a", "é", "c", None]), "w " * rng.choice([0, 3, 40, 900])) for i in range(400)]
    rows += [(1000, "tiny", "one"), (1001, "blank", None), (1002, "a", "w\x0b" * 30_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, target int")
    found = {r.doc_id: r for r in mixing.mixture(docs).collect()}
    sizes = Counter()
    for i, source, text in rows:
        assert found[i].size == len((text or "").split())
        sizes[source] += found[i].size
    targets = plain_targets(sizes, (5, 2, 1), 1.5)
    taken = Counter()
    for i, source, _ in rows:
        assert found[i].source_size == sizes[source] and found[i].target == pytest.approx(targets[source])
        assert 0 <= found[i].taken <= 2 * found[i].size
        taken[source] += found[i].taken
    assert all(abs(taken[s] - targets[s]) <= len(sizes) for s in sizes)
    assert {r.doc_id: r for r in mixing.mixture(docs.repartition(3)).collect()} == found
    assert mixing.mixture(docs.limit(0)).collect() == []
    clashing = docs.selectExpr("*", *(f"'x' AS {c}" for c in ("id", "row", "size", "copies", "taken_id", "_id", "_copy", "taken")))
    mixed = mixing.mixed_documents(clashing)
    assert mixed.columns == clashing.columns and {r.copies for r in mixed.collect()} == {"x"}


def test_the_queue_alone_decides_the_mix(spark, monkeypatch):
    rows = [(i, "ab"[i % 2], "w " * 500) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    by_source = lambda found: dict(found.join(docs, "doc_id").groupBy("source").agg(F.sum("taken")).collect())
    assert by_source(mixing.mixture(docs, weights=(3, 1), share=1.0)) == {"a": 15_000, "b": 5_000}
    # In another order than that of finish times, the same budget takes other amounts.
    monkeypatch.setattr(mixing, "first_words", lambda queue, budget, order, run=mixing.first_words: run(queue, budget, order[1:]))
    assert by_source(mixing.mixture(docs, weights=(3, 1), share=1.0)) == {"a": 20_000, "b": 0}


def test_mix_with_repeated_and_null_ids(spark):
    rows = [(1, "a", "one two")] * 5 + [(None, "a", "three four")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = Counter(r.doc_id for r in mixing.mixed_documents(docs, share=2.0).collect())
    assert mixed == {1: 10, None: 4}


def test_shards_split_only_where_too_large(spark):
    rng = random.Random(2)
    rows = [(i, "é" * rng.choice([1, 10, 100, 400])) for i in range(500)] + [(7777, "x" * 5000), (8, None)]
    rows += [(42, "same text")] * 900
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit(1))
    found = sharding.assign_shards(docs, max_bytes=2000).collect()
    assert Counter((r.doc_id, r.bytes) for r in found) == Counter((i, len((t or "").encode())) for i, t in rows)
    total = Counter()
    count = Counter(r.shard for r in found)
    for r in found:
        total[r.shard] += r.bytes
    for shard, size in total.items():
        assert size <= 2000 or count[shard] == 1
        parent = sum(n for other, n in total.items() if other.startswith(shard[:-1]))
        assert not shard or parent > 2000
        assert not any(other != shard and other.startswith(shard) for other in total)
    assert all(r.shard_bytes == total[r.shard] and r.depth == len(r.shard) for r in found)
    assert {r.shard for r in sharding.assign_shards(docs).collect()} == {""}
    assert sharding.assign_shards(docs.limit(0)).collect() == []


def test_network_gradients():
    model = language.ByteTagger(["a", "b", "c"], np.random.default_rng(1), 4)
    model.weights = {k: w.astype(float) for k, w in model.weights.items()}
    codes = np.random.default_rng(2).integers(0, 9, (12, 5))
    codes[10:, 0] = language.PAD
    target = np.array([0, 1, 2, 0, 1])
    _, grads = model.gradients(codes, target)
    for name, weight in model.weights.items():
        at = np.unravel_index(np.abs(grads[name][:, :9]).argmax(), grads[name][:, :9].shape)
        weight[at] += 1e-3
        above = model.gradients(codes, target)[0]
        weight[at] -= 2e-3
        below = model.gradients(codes, target)[0]
        weight[at] += 1e-3
        assert grads[name][at] == pytest.approx((above - below) / 2e-3, rel=1e-2, abs=1e-5)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    words = {"en": ["the", "and", "thing", "with", "those"], "fr": ["les", "été", "que", "dans", "vous"]}
    make = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    train = [(i, make(lang, 60), lang) for i in range(150) for lang in words] + [(999, None, "en"), (998, "12", "xx")]
    test = [(i, make(lang, n), lang) for i, n in enumerate([8, 30, 20_000] * 10) for lang in words]
    test += [(500, None, "en"), (501, "", "en"), (502, "12 !", "fr")]
    schema = "doc_id long, text string, lang string"
    model = language.train_language_model(spark.createDataFrame(train, schema))
    found = language.predict_languages(spark.createDataFrame(test, schema), model).collect()
    right = [r.lang_pred == r.lang for r in found if r.doc_id < 500]
    assert sum(right) / len(right) > 0.95 and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id >= 500} == {"und"}
    clashing = spark.createDataFrame(test, schema).selectExpr(
        "*", *(f"'x' AS {c}" for c in ("score", "LANG_PRED", "_letters", "has_letters")))
    kept = language.keep_known_languages(clashing, model)
    assert kept.columns == clashing.columns
    assert [(r.doc_id, r.score, r.LANG_PRED) for r in kept.collect()] == [(r.doc_id, "x", "x") for r in found if r.doc_id < 500]
    nothing = language.train_language_model(spark.createDataFrame([], schema))
    assert {r.lang_pred for r in language.predict_languages(spark.createDataFrame(test, schema), nothing).collect()} == {"und"}


# The chat turns are made up for the test; several imitate control strings.
CHATS = [
    (1, 0, "system", "be [brief] <now>"), (1, 1, "user", "a<|end|>b"), (1, 2, "user", "<|text|>"),
    (1, 3, "assistant", "one <.] [. "), (1, 4, "assistant", None), (1, 5, "assistant", "<<[[..|two\n"),
    (2, 3, "assistant", "late"), (2, 1, None, "who"), (2, None, "user<", ""), (3, 0, "assistant", ""),
    (4, 0, "user", "same"), (4, 0, "user", "same"),
]


def test_chats_read_back_exactly(spark):
    turns = spark.createDataFrame([(*t, 1) for t in CHATS], "conv_id long, turn long, role string, text string, turns int")
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    for conv in {c[0] for c in CHATS}:
        own = sorted((c for c in CHATS if c[0] == conv), key=lambda c: (c[1] is not None, c[1] or 0))
        lines = "".join(f"{c[2] or ''}\n{c[3] or ''}\n" for c in own)
        trained = "".join(c[3] or "" for c in own if c[2] == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(lines.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    first = chat.format_conversations(turns).where("conv_id = 1").first().formatted
    assert first.count(chat.TURN) == 3 and first.count(chat.NEXT) == 3


def test_archives_give_back_every_page(spark, tmp_path):
    big = "é" * 600
    pages = [(1, "http://a.example.org/x?q=1", big), (2, "http://a.example.org/x?q=1", big), (3, None, big),
             (4, "http://b.example.org", "small"), (5, "http://b.example.org/", "small"), (6, "no url\r\n[", None),
             (7, "http://[bad/", "\r\n\r\n" * 50_000)] + [(i, "http://hot.example.org/", f"{i}") for i in range(10, 60)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, key string")
    folder, date = str(tmp_path / "warc"), "2026-01-01T00:00:00Z"
    captures = warc.write_archives(table, folder, date)
    payload = lambda html: (html or "").encode()
    for r in warc.read_records(captures, folder).collect():
        html = payload(next(p[2] for p in pages if p[0] == r.page_id))
        refers = 3 if r.page_id in (1, 2) else None
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert (r.record_type, r.refers_to) == ("revisit" if refers else "response", refers)
        assert r.payload == (None if refers else html)
    files = warc.write_index(captures, folder, block_lines=4)
    wanted = spark.createDataFrame([("http://hot.example.org/",), ("http://a.example.org/x?q=1",), ("http://none/",)], "uri string")
    assert sorted(r.page_id for r in warc.find_captures(wanted, files, folder).collect()) == [1, 2, *range(10, 60)]
    everything = warc.archive_and_read(spark, table, str(tmp_path / "all"), date).collect()
    assert sorted(r.page_id for r in everything) == sorted(p[0] for p in pages)
    assert warc.archive_and_read(spark, table.limit(0), str(tmp_path / "none"), date).collect() == []


def test_token_totals_after_repeated_commits(spark, tmp_path):
    schema = "doc_id long, source string, lang string, text string"
    first = [(1, "a", "en", "one two"), (2, "a", "en", "three"), (3, None, "fr", None), (4, "b", None, "x y z"), (4, "b", None, "x y z")]
    second = [(1, "a", "en", "one two three"), (3, "a", "fr", "moved"), (4, "b", None, "x y z"), (4, "b", None, "x y z")]
    count = lambda rows: rollups.document_tokens(spark.createDataFrame(rows, schema), word_tokenizer_path(), "v1")
    table = str(tmp_path / "totals")
    assert rollups.token_totals(spark, table).collect() == []
    rollups.commit_changes(rollups.signed_changes(count([]), count(first)), table, 1)
    for _ in range(3):
        rollups.commit_changes(rollups.signed_changes(count(first), count(second)), table, 2)
    expected = defaultdict(lambda: [0, 0])
    for _, source, lang, text in second:
        expected[source, lang, "v1"][0] += 1
        expected[source, lang, "v1"][1] += len(whole_ids(text))
    found = {(r.source, r.lang, r.tokenizer_version): [r.documents, r.tokens] for r in rollups.token_totals(spark, table).collect()}
    assert found == expected
