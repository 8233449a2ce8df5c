"""Copied benchmark passages against a search of every window. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from ledgerspark.llm import decontamination


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+",
                      re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    windows = []
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        windows += [(item, words[i:i + size]) for i in range(len(words) - size + 1) if words]
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
        names = sorted(str(i) for i in found if i is not None)
        out.append((doc_id, len(words), len(hit), len(names), sha256(",".join(names).encode()).hexdigest(),
                    bool(hit)))
    return out


def collect(docs, items):
    return sorted(map(tuple, decontamination.contaminated_documents(docs, items).collect()), key=str)


def test_hits_equal_a_search_of_every_window(table):
    rng = random.Random(3)
    vocabulary = [*"abcde", "Été", "x1", "ZZ"]

    def text(n, words=vocabulary):
        return "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "_", "\x7f"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 4, 9, 10, 11, 14, 30]), vocabulary + ["qq", "rr"]))
             for i in range(25)]
    items += [(3, "repeated id of an item that has ten words or more in it"), (90, ""), (91, None),
              (92, "same same same same same same same same same same same"), (None, "no id here"),
              (93, items[0][1]), (93, items[0][1])]
    docs = []
    for i in range(120):
        parts = [text(rng.randint(0, 12))]
        for _ in range(rng.randint(0, 3)):
            words = (rng.choice(items)[1] or "").split(" ")
            start = rng.randint(0, len(words) - 1)
            parts += [" ".join(words[start:start + rng.randint(5, 30)]), text(rng.randint(0, 9))]
        docs.append((i, " ".join(parts)))
    docs += [(200, None), (201, ""), (202, "--- !!"), (203, "same " * 500), (204, "No ID here"),
             (205, "one two"), (206, "one two"), (None, "no id here")]
    got = collect(table([(*d, 1) for d in docs], "doc_id long, text string, item int").repartition(3),
                  table([(*x, 1) for x in items], "item_id int, text string, gram int"))
    assert got == sorted(brute_force(docs, items), key=str)
    assert sum(row[2] > 0 for row in got) > 30


def test_repeated_rows_and_repeated_ids(table):
    item = "a b c d e f g h i j k"
    docs = [(1, item), (1, item), (1, "a b c"), (2, f"x {item} y")]
    got = collect(table(docs, "doc_id long, text string"), table([("q", item)], "item_id string, text string"))
    assert [row[:3] for row in got] == [(1, 11, 11), (1, 3, 0), (2, 13, 11)]


def test_empty_tables(table):
    docs = table([(1, "a b")], "doc_id long, text string")
    items = table([("q", "a b")], "item_id string, text string")
    assert [row[:3] for row in collect(docs, items.where(F.lit(False)))] == [(1, 2, 0)]
    assert collect(docs.where(F.lit(False)), items) == []
