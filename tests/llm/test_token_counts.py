import random

import pytest
from tokenizers import Tokenizer

from keytally.llm.token_counts import TokenCounter, count_tokens

ODD = ["", "a", " ", "  a", "a  ", "it's we're they'll I'd 've 'l 'r x 'q ''s '''re '' 're", "'ll'll'LL's",
       "<|endoftext|>", " <|endoftext|>  b\n\n<|endoftext|><|endoftext|>", "=" * 5000, "ab" * 3000, "a" * 900 + " " * 777,
       "日本語 テスト。\r\n\r\n\t x", "　　x  y z", "é é ​१२३ ½ Ⅷ", "😀😀👩‍👩‍👧 it’s",
       "\x1c\x1d \x85 x\x0b\x0c y"]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return tokenizer_file.replace("word_bpe_49k", "byte_bpe_50k")


def library_counts(vocabulary, texts):
    return [len(e.ids) for e in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_tokenizer(vocabulary):
    pick = random.Random(3)
    letters = "aabbestr  '\n\t'slvdm.,!12é日 　=-"
    texts = ODD + ["".join(pick.choice(letters) for _ in range(pick.randrange(1, 900))) for _ in range(800)]
    assert TokenCounter(vocabulary).count(texts).tolist() == library_counts(vocabulary, texts)


def test_counts_go_on_when_compiling_starts_anew(vocabulary, monkeypatch):
    monkeypatch.setattr("keytally.llm.token_counts.STATES_KEPT", 50)
    monkeypatch.setattr("keytally.llm.token_counts.BLOCK", 300)
    text = " ".join(ODD)
    assert TokenCounter(vocabulary).count([text, "end", ""]).tolist() == library_counts(vocabulary, [text, "end", ""])


def test_other_vocabularies_are_refused(tokenizer_file):
    with pytest.raises(ValueError):
        TokenCounter(tokenizer_file)


def test_rows_keep_their_columns(spark, vocabulary):
    rows = [(1, "two words", 7), (1, "two words", 7), (None, None, 8), (3, "x" * 300_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, N_TOKENS int")
    found = count_tokens(docs, vocabulary)
    assert found.columns == ["doc_id", "text", "n_tokens"]
    expected = library_counts(vocabulary, [text or "" for _, text, _ in rows])
    assert sorted((r.text or "", r.n_tokens) for r in found.collect()) == sorted(
        (text or "", n) for (_, text, _), n in zip(rows, expected))
    assert count_tokens(docs.limit(0), vocabulary).collect() == []
