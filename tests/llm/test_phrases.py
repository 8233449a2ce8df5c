"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerspark.llm import phrases


def brute_force(rows, min_count, top):
    """``lang, rank, phrase, a, l, r, n, score`` by plain counting in memory."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        total[lang] += 0
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in (1, 2, 3)
                          for i in range(len(words) - k + 1))
    candidates = {p: n for p, n in counts.items() if len(p[1]) > 1 and n >= min_count}
    found = []
    for (lang, words), a in candidates.items():
        longer = [n for (other, w), n in candidates.items() if other == lang and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if any(100 * n >= 50 * a for n in longer):
            continue
        score, _, l, r = min((1000000 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
                              counts[lang, words[:k]], counts[lang, words[k:]])
                             for k in range(1, len(words)))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return out


def texts(seed: int, many: int):
    rng = random.Random(seed)
    words = [*"abcdefgh", "É", "ß", "x\x00y", "Ab", "AB"]
    seps = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", "! "]
    fixed = ["new york city", "New York", "of the"]
    return [(rng.choice(["en", "fr", None]),
             "".join(rng.choice(words + fixed) + rng.choice(seps) for _ in range(rng.randint(0, 80))))
            for _ in range(many)]


def collect(df):
    return sorted(map(tuple, df.collect()))


def test_collocations_equal_a_plain_count(table, monkeypatch):
    rows = texts(1, 150) + [("en", None), (None, ""), ("de", "..."), ("fr", " \t ")]
    docs = table([(t, l, 1) for l, t in rows], "text string, lang string, phrase int").repartition(3)
    for chunk, bits, top in ((4_000_000, 2 ** 16, 2000), (300, 64, 5)):
        monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
        got = collect(phrases.collocations(docs, min_count=4, top=top, bits=bits))
        assert got == sorted(brute_force(rows, 4, top)) and got


def test_a_poor_sample_changes_nothing(table, monkeypatch):
    rows = texts(2, 60)
    docs = table([(t, l) for l, t in rows], "text string, lang string")
    passes = []
    count = phrases.count_phrases
    monkeypatch.setattr(phrases, "count_phrases",
                        lambda *a, **k: passes.append(1) or count(*a, **k))
    monkeypatch.setattr(phrases, "SAMPLE", 10 ** 9)  # nothing is sampled
    assert collect(phrases.collocations(docs, 4)) == sorted(brute_force(rows, 4, 2000))
    assert len(passes) == 4  # the sample, then words, pairs and triples


def test_large_counts_stay_exact(spark, monkeypatch):
    big = 10 ** 12 + 1
    named = spark.createDataFrame(
        [("en", 0, "", 9 * big), ("en", 1, "a", big + 2), ("en", 1, "b", big), ("en", 2, "a b", big)],
        "lang string, size int, phrase string, n long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *a: named)
    row = phrases.collocations(named).first()
    assert row["score"] == 1000000 * big * big // ((big + 2) * big)


def test_empty_table(documents):
    assert phrases.collocations(documents("a b").where(F.lit(False))).count() == 0
