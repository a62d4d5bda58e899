import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from msglog.llm import alignment
from msglog.llm.encoding import piece_bytes, read_tokenizer, tokenizer_file
from msglog.tables import load

ODD = [None, "", " ", "\n\n  a  b\t\n", "it's we'll", "a<|endoftext|>b <s> </s> <0x41>", "a▁b", "café 你好 \U0001f600", "a\x00b", "the  end ", "ﬁ x́ Ⅷ"]


@pytest.fixture(scope="module")
def expected():
    """The report of a table, worked out one token at a time."""
    first, second = Tokenizer.from_file(tokenizer_file()), SentencePieceProcessor(model_file=alignment.piece_file())
    first.encode_special_tokens = True
    bytes_a = piece_bytes(read_tokenizer(tokenizer_file()))

    def spelt(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    def groups(text):
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        if not text or b"".join(map(spelt, b)) != f" {text}".encode():
            return []
        found, held, at, j, behind = [], ([], []), 0, 0, 0
        for i in a:
            at += len(bytes_a[i])
            held[0].append(i)
            while j < len(b) and behind + len(spelt(b[j])) <= at:
                behind += len(spelt(b[j]))
                held[1].append(b[j])
                j += 1
            if behind == at:
                found.append(held)
                held = ([], [])
        return found

    def report(texts):
        cut = [groups(t or "") for t in texts]
        pairs = Counter((a[-1], b[-1]) for text in cut for a, b in text)
        most = {}
        for (_, b), n in pairs.items():
            most[b] = max(n, most.get(b, 0))
        rows = []
        for text in cut:
            counts = [pairs[a[-1], b[-1]] for a, b in text]
            listed = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in text)
            rows.append((
                sum(len(a) for a, _ in text), sum(len(b) for _, b in text), len(text), len(text),
                sum(pairs[a[-1], b[-1]] == most[b[-1]] for a, b in text), sum(counts), hashlib.sha256(listed.encode()).hexdigest() if text else ""))
        return rows, pairs

    return report


def reported(docs):
    linked = alignment.aligned_links(docs, tokenizer_file(), alignment.piece_file())
    table = alignment.translation_table(linked, tokenizer_file(), alignment.piece_file())
    return alignment.alignment_report(linked, table), table


def test_odd_texts_match_a_walk_over_the_tokens(rows, expected):
    random.seed(3)
    signs = [" ", "  ", "\n", "a", "the", "é", "'s", "12", "!", "</s>", "　", "\t", "ing", "▁", "\U0001f600"]
    texts = ODD + ["".join(random.choices(signs, k=9)) for _ in range(400)]
    got, table = reported(rows(list(enumerate(texts)), {"ids_a": "'clash'", "doc": "1", "n_a": "2"}))
    want, pairs = expected(texts)
    assert [tuple(r)[1:] for r in got.orderBy("doc_id").collect()] == want
    assert {(r["id_a"], r["id_b"]): r["n_links"] for r in table.collect()} == pairs


def test_long_texts_are_cut_without_a_trace(rows, expected, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_BYTES", 40)
    texts = ["one word after another, and it's long enough to be cut in several places  or so " * 3, "x" * 300, " " * 5000 + "end", "\n" * 4000]
    assert [tuple(r)[1:] for r in reported(rows(list(enumerate(texts))))[0].orderBy("doc_id").collect()] == expected(texts)[0]


def test_whole_table(spark, sf0001, expected):
    docs = load(spark, sf0001, "documents").orderBy("doc_id").collect()
    got = alignment.token_alignment(spark, sf0001).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in docs]
    assert [tuple(r)[1:] for r in got] == expected([r["text"] for r in docs])[0]


def test_repeated_rows_and_empty_tables(rows):
    one = reported(rows([(1, "again and again"), (1, "again and again")]))[0].collect()
    assert len(one) == 2 and one[0] == one[1] and one[0]["count_sum"] == 4 + 2 + 4
    assert reported(rows([]))[0].count() == 0


def test_groups_spell_the_same_bytes(rows):
    docs = rows([(1, "tokenisation isn't hard"), (2, None)], {"ids_a": "'clash'", "doc": "7"})
    got = {r["doc_id"]: r for r in alignment.align_documents(docs, tokenizer_file(), alignment.piece_file()).collect()}
    first, second = alignment.byte_ranks(tokenizer_file()), alignment.piece_encoder(alignment.piece_file())[1]
    a, b, row = iter(got[1]["ids_a"]), iter(got[1]["ids_b"]), got[1]
    groups = [(b"".join(first[next(a)] for _ in range(x)), b"".join(second[next(b)] for _ in range(y))) for x, y in zip(row["sizes_a"], row["sizes_b"])]
    assert all(x == y for x, y in groups) and b"".join(x for x, _ in groups) == b" tokenisation isn't hard" and row["doc"] == 7
    assert got[2]["ids_a"] == got[2]["sizes_b"] == []
