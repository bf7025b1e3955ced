"""Periodic runs against a plain comparison of all words for every period."""

import random
import re

from tickscope.llm import runs


def brute_force(words, times=4, least=6):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - start + period >= max(least, times * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_runs_equal_brute_force(docs):
    random.seed(6)
    texts = [None, "", " \n", "a", "a a a a a a", " a\ta a  a a a b\n", "x y " * 400, "same line here\n" * 3000 + "end"]
    for _ in range(1500):
        words = random.choices("abcde"[: random.randint(1, 5)], k=random.randint(0, 40))
        at, period = random.randint(0, 10), random.randint(1, 6)
        if random.random() < 0.4:
            words = [w if i < at else words[(i - at) % period] for i, w in enumerate(words)]
        texts.append(random.choice([" ", "\n", " \t"]).join(words))
    rows = runs.collapse_runs(docs(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = words_of(texts[r.doc_id])
        expected = brute_force(words) if len(words) < 2000 else [(0, 9000, 3)]
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), expected)
        gone = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert words_of(r.text) == [w for i, w in enumerate(words) if i not in gone]
        assert expected or r.text == texts[r.doc_id]
    assert runs.collapse_runs(docs([])).count() == 0


def test_digests_name_the_longest_run(docs):
    rows = {r.doc_id: r for r in runs.run_digests(docs(["a a a a a a b c b c b c b c b", None])).collect()}
    assert tuple(rows[0])[1:6] == (2, 6, 9, 2, 4500)
    assert tuple(rows[1])[1:6] == (0, None, None, None, None)
    assert rows[1].runs_sha256 == rows[1].collapsed_sha256
