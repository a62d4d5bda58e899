import hashlib
import random

import pytest
from tokenizers import Tokenizer

from msglog.llm import encoding, token_counts
from msglog.tables import load

ODD = [
    None, "", " ", "\n\n  a  b\t\n", "it's we'll I'D don't 'sx", "a<|endoftext|>b  <|endoftext|> c", "<|endoftext|", "$$$<|endoftext|>!!",
    "café naïve  　x y", "你好世界 \U0001f600\U0001f468‍\U0001f469 x́", "12345 ab12 ٣٤", "\x00\x1c\x85 z", "$" * 70_000,
    "word " * 60_000, "x" * 5_000, "a\r\nb\r\n\r\n  c", "İſK",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(encoding.tokenizer_file())


def expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    text = tokenizer.decode(ids, skip_special_tokens=False)
    return len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()


def test_odd_texts_encode_like_the_tokenizer(rows, tokenizer):
    signs = [" ", "  ", "\n", "a", "é", "'", "s", "'ll", "1", "!", "<|endoftext|>", "　", "\t", "<", "|"]
    random.seed(5)
    texts = ODD + ["".join(random.choices(signs, k=12)) for _ in range(800)]
    docs = rows(list(enumerate(texts)) + [(1, "twice"), (1, "twice")], {"words": "'clash'", "ids": "1", "doc": "2"})
    got = encoding.round_trip(docs, encoding.tokenizer_file()).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        text = "twice" if r["n_tokens"] == 2 and r["doc_id"] == 1 else texts[r["doc_id"]]
        if r["doc_id"] != 1:
            assert tuple(r)[1:] == expected(tokenizer, text), repr(text)[:80]


def test_whole_table_encodes_like_the_tokenizer(spark, sf001, tokenizer):
    docs = load(spark, sf001, "documents")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in encoding.encoding_round_trip(spark, sf001).collect():
        assert tuple(r)[1:] == expected(tokenizer, texts.pop(r["doc_id"]))
    assert not texts


def test_ids_and_texts_keep_other_columns(rows, tokenizer):
    docs = rows([(1, "a b"), (2, None)], {"doc": "2", "ids": "'clash'"})
    encoded = encoding.encode_documents(docs, encoding.tokenizer_file())
    got = {r["doc_id"]: r for r in encoding.decode_documents(encoded, encoding.tokenizer_file()).collect()}
    assert got[1]["ids"] == tokenizer.encode("a b").ids and got[1]["decoded"] == "a b" and got[1]["doc"] == 2
    assert got[2]["ids"] == [] and got[2]["decoded"] == ""


def test_decoding_repairs_broken_ids(spark, tokenizer):
    lists = [[220, 50256, 9999999, -1, None], None, [], tokenizer.encode("é\U0001f600").ids[:-1]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "doc_id long, ids array<int>")
    got = [r["decoded"] for r in encoding.decode_documents(df, encoding.tokenizer_file()).orderBy("doc_id").collect()]
    assert got[:3] == [" <|endoftext|>", "", ""] and got[3] == tokenizer.decode(lists[3], skip_special_tokens=False)


def test_limits_answer_truncated_totals(rows, tokenizer):
    texts = ["a " * n for n in (0, 3, 3, 8, 40)] + [None]
    lengths = [len(tokenizer.encode(t or "").ids) for t in texts]
    histogram = token_counts.length_histogram(rows(list(enumerate(texts))), encoding.tokenizer_file())
    got = token_counts.context_limits(histogram).collect()
    assert {r["context_limit"] for r in got} == set(lengths)
    for r in got:
        limit = r["context_limit"]
        assert r["kept_tokens"] == sum(min(n, limit) for n in lengths)
        assert r["tokens_over"] == sum(n for n in lengths if n > limit)
        assert r["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    empty = token_counts.context_limits(token_counts.length_histogram(rows([]), encoding.tokenizer_file()))
    assert empty.count() == 0
