"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from sondeqc.llm.phrases import collocations


def plain(docs, least, top):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    f[lang, tuple(words[i : i + size])] += 1
    candidates = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    covered = set()
    for (lang, words), longer in candidates.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words) and (lang, words[i:j]) in candidates and 100 * longer >= 80 * candidates[lang, words[i:j]]:
                    covered.add((lang, words[i:j]))
    rows = {}
    for (lang, words), a in candidates.items():
        if (lang, words) not in covered:
            cut = min((2000000 * a // (f[lang, words[:k]] + f[lang, words[k:]]), k) for k in range(1, len(words)))
            l, r = f[lang, words[: cut[1]]], f[lang, words[cut[1] :]]
            rows.setdefault(lang, []).append((-cut[0], -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, n[lang], -score)
            for lang, found in rows.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("seed, least, top, bits", [(1, 3, 50, 1 << 20), (2, 5, 7, 1 << 15), (3, 2, 2000, 64)])
def test_equals_plain_count(spark, seed, least, top, bits):
    """With 64 bits the bitmap holds nearly everything, which must not change the result."""
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "new", "York", "york", "city", "été", "a\x1cb", "x" * 300, "don't", "zz"]
    docs = [(rng.choice(["en", "en", "en", "de", None, "und"]),
             "".join(rng.choice(vocabulary) + rng.choice([" "] * 8 + ["\t ", ". ", ",", "\n", "?!"]) for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    docs += [("en", None), ("en", ""), ("fr", "..."), ("en", "one phrase that is copied again and again")] + [("en", "one phrase that is copied again and again")] * 9
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, phrase int").repartition(5)
    found = [tuple(r) for r in collocations(frame, least, top, bits).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(docs, least, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
