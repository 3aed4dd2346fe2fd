"""The language model: counts against plain Python, gradients by differences, and what it learns."""

import gc
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keytally.llm.attention_scores import (CONTEXT, END, RANKS, STRIDE, Model, _batch, _slices, _Subwords, _windows,
                                           score_texts, tokenize_lower)
from keytally.llm.packing import WordTokenizer
from keytally.session import reliable_checkpoint


def test_gradients_match_differences():
    draw = np.random.default_rng(1)
    model = Model(draw.integers(0, 50, 3000).astype(float), draw.poisson(0.1, (RANKS, RANKS)).astype(float))
    model.prior, model.hidden = model.prior.astype(float), model.hidden.astype(float)
    model.weights = [draw.normal(0, 0.5, w.shape) for w in model.weights]
    seen = draw.integers(0, RANKS, (3, STRIDE + CONTEXT))
    target, used = draw.integers(0, RANKS, (3, STRIDE)), draw.random((3, STRIDE)) < 0.8

    def loss():
        odds, sums, _ = model.forward(seen)
        found = np.take_along_axis(odds, model.classes[target][..., None], -1) - np.log(sums)
        return -(found[..., 0] * used).sum() / used.sum()

    for weight, gradient in zip(model.weights, model.gradients(seen, target, used), strict=True):
        at = np.unravel_index(np.argmax(np.abs(gradient)), weight.shape)
        old = weight[at]
        weight[at] = old + 1e-4
        above = loss()
        weight[at] = old - 1e-4
        assert math.isclose((above - loss()) / 2e-4, gradient[at], rel_tol=0.02)
        weight[at] = old


def test_windows_predict_every_subword_once_from_its_own_text():
    draw = np.random.default_rng(5)
    texts = [draw.integers(1, RANKS, n).tolist() for n in (1, STRIDE, STRIDE + 1, 5 * STRIDE - 1, 2)]
    bounds = np.cumsum([0, *map(len, texts)])
    seen, wanted, used = _batch(*_windows(np.concatenate(texts), bounds, 0))
    want = [([0] * (CONTEXT + 1) + text)[i - i % STRIDE:i + CONTEXT + 1] + [subword]
            for text in texts for i, subword in enumerate(text)]
    got = [[*seen[w, :CONTEXT + at + 1], wanted[w, at]] for w, at in zip(*np.nonzero(used), strict=True)]
    assert got == want


def test_words_are_spelled_as_the_vocabulary_does(tokenizer_file):
    subwords = _Subwords(tokenizer_file)
    for word in ["red", "don't", "x<y", "été,", "çà", "1234", "***ab...", "a\x01b", "straße", "日本語", "naïve÷2"]:
        ids = np.frombuffer(subwords.ids(word.encode()), "<u4")
        assert (ids // 2).tolist() == subwords.tokenizer.encode(word, add_special_tokens=False).ids
        assert np.flatnonzero(ids & 1).tolist() == [len(ids) - 1]
    assert (np.frombuffer(subwords.ids("É".encode()), "<u4") // 2 - END - 1).tolist() == list("É".encode())


def test_counts_and_order(spark, tokenizer_file):
    draw = random.Random(2)
    texts = [" ".join(draw.choice([["red", "green", "Blue,"], ["uno", "dos", "tres"]][i % 2]) for _ in range(60))
             for i in range(300)] + [None, "", "É unseen", "red"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, tokenizer_file, F.col("doc_id") % 5 != 0).collect()}
    words = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        r = got[i]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (r.held_out, r.n_tokens, r.n_known) == (i % 5 == 0, len(ws), sum(counts[w] > 0 for w in ws))
        assert r.train_tokens == total and math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_following_subwords_add_up_to_one():
    draw = np.random.default_rng(3)
    counts, pairs = draw.integers(0, 50, 3000).astype(float), draw.poisson(0.01, (RANKS, RANKS)).astype(float)
    model = Model(counts, pairs)
    after = np.exp(model.prior[:, model.classes] + model.rest)
    others = np.exp(model.within[model.ranks == RANKS - 1]).sum()
    assert np.allclose(after.sum(1), 1, atol=1e-4) and math.isclose(others, 1, rel_tol=1e-4)


@pytest.mark.parametrize(("n_texts", "n_words"), [(3000, 40), (100, 3000)])
def test_attention_sees_past_the_neighbour(spark, tokenizer_file, n_texts, n_words):
    """Words of one of two languages with "x" between them: only attention tells which language comes after an "x".

    Few long texts teach as much as many short ones.
    """
    draw = random.Random(4)
    languages = ["the and for with from that this have".split(), "der die das und mit von den ist".split()]
    texts = [" x ".join(draw.choices(languages[i % 2], k=n_words)) for i in range(n_texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = score_texts(docs, tokenizer_file, F.col("doc_id") % 5 != 0).where("held_out")
    score = held_out.agg(F.avg("score")).first()[0]
    later = n_words - 1
    ending = math.log10(1 / n_words) + later * math.log10(later / n_words)  # a text can end after any word
    neighbours_only, best = ending - n_words * math.log10(16), ending - math.log10(16) - later * math.log10(8)
    assert score > (neighbours_only + 2 * best) / 3


def test_later_stages_hold_no_tokenizer(spark, tokenizer_file):
    docs = spark.range(0, 64, 1, 16).selectExpr("id", "'red green blue' as text")
    tokens = reliable_checkpoint(tokenize_lower(docs, tokenizer_file))

    def held(batches):
        for batch in _slices(batches):
            found = sum(isinstance(o, WordTokenizer) for o in gc.get_objects())
            yield pa.RecordBatch.from_arrays([pa.array([found] * batch.num_rows)], names=["found"])

    assert tokens.repartition(16).mapInArrow(held, "found long").agg(F.sum("found"), F.count("*")).first() == (0, 64)
