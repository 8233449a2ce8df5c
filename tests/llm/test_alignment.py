"""Token alignment against whole texts encoded by both libraries. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from ledgerspark.llm import alignment


def byte_letters():
    """The letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    assert set(letters) == set(pre_tokenizers.ByteLevel.alphabet())
    return letters


def brute_force(docs):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_letters()
    linked, held = [], Counter()
    for doc_id, text in docs:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not (text and b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode()):
            linked.append((doc_id, [], [], [], []))
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)]
        begins = [[0, *e[:-1]] for e in ends]
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if max(begins[0][i], begins[1][j]) < min(ends[0][i], ends[1][j])]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([x for x, e in zip(ids, side) if start < e <= end]
                                for ids, side in ((a, ends[0]), (b, ends[1]))))
            start = end
        held.update(set(links))
        linked.append((doc_id, a, b, links, groups))
    best = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    return [(doc_id, len(a), len(b), len(groups), len(links),
             sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links),
             sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode())
             .hexdigest() if a else "", sum(len(x) * len(y) for x, y in groups))
            for doc_id, a, b, links, groups in linked]


def test_alignment_equals_whole_texts(table):
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", "\n\n", " \n ", "\t", "Straße", "it's", "don't", "12345", "日本語", "　",
             " ", "😀", "é", "é", "</s>", "<s>", "<unk>", "<0x41>", "<|endoftext|>", "...", "--", "\x00",
             "\x1c", "\x85", "xyzzy", "alignment", "tokenizers", ",", ".", "\r\n", "​", "ﬁ"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 40)))
             for _ in range(300)]
    texts += [None, "", " ", "   ", "\n", "a ", " a", "a  ", "has ▁ in it", "▁", "no" * 3000, "a b " * 500,
              texts[0], texts[0], "the end"]
    docs = list(enumerate(texts))
    got = alignment.align_documents(table([(*d, 1) for d in docs], "doc_id long, text string, pair int")
                                    .repartition(3)).collect()
    assert sorted(map(tuple, got)) == brute_force(docs)


def test_repeated_rows_count_each(table, monkeypatch):
    docs = [(1, "one text"), (1, "one text"), (2, "another text"), (None, "one text"), (3, None)]
    want = sorted(brute_force(docs), key=str)
    monkeypatch.setattr(alignment, "SLICE_PIECES", 1)
    monkeypatch.setattr(alignment, "REMEMBERED", 1)
    df = table(docs, "doc_id long, text string")
    assert sorted(map(tuple, alignment.align_documents(df).collect()), key=str) == want
    assert alignment.align_documents(df.limit(0)).count() == 0


def test_texts_are_tokenized_once(table):
    """The returned table reads the pairs of ids that the first pass has written."""
    df = alignment.align_documents(table([(1, "one text")], "doc_id long, text string"))
    assert "MapInArrow" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_product_of_rows():
    left = alignment.Rows.of(np.array([2, 0, 1]), np.array([0, 2, 1]))
    right = alignment.Rows.of(np.array([2, 1, 2]), np.array([0, 3, 1, 1, 3]))
    product = left.times(right, 4)
    assert product.starts.tolist() == [0, 3, 3, 4] and product.columns.tolist() == [0, 1, 3, 1]
