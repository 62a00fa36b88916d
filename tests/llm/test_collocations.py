"""Collocations equal a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

from logloom.llm import collocations
from tests.llm.rows import documents


def expected(rows, least, top):
    f, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                f[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        phrases = [p for p, a in counts.items() if len(p) > 1 and a >= least]
        longer = Counter()
        for p in phrases:
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        longer[p[i:j]] = max(longer[p[i:j]], counts[p])
        rows = []
        for p in phrases:
            a = counts[p]
            score, _, l, r = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                 for k in range(1, len(p)))
            if 100 * longer[p] < 80 * a:
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_equals_plain_counts(spark, monkeypatch):
    rnd = random.Random(2)
    words = ["the", "The", "cat", "sat", "été", "on", "a", "mat", "x" * 50, "ok.", "no,yes", "b\nc", "!", "ＯＫ"]
    texts = [" ".join(rnd.choices(words, range(len(words), 0, -1), k=rnd.randrange(40))) for _ in range(300)]
    texts += [None, "", " ", "\t cat \t sat  ", ".", *["on the mat"] * 90, "cat sat " * 5000]
    docs = documents(spark, texts)
    rows = [(r.text, r.lang) for r in docs.collect()]
    want = expected(rows, 30, 40)
    for block, bits in ((4 << 20, 24), (500, 15)):  # small blocks cut texts, and few slots are shared by many phrases
        monkeypatch.setattr(collocations, "BLOCK", block)
        monkeypatch.setattr(collocations, "SLOT_BITS", bits)
        assert sorted(map(tuple, collocations.collocations(docs, 30, 40).collect())) == want
    assert collocations.collocations(docs.limit(0)).count() == 0
