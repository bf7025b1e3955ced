"""Repeats and near copies against plain Python over all pairs."""

import random
import re

from tickscope.llm import jaccard, repeats

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def corpus():
    random.seed(3)
    base = [f"w{random.randint(0, 400)}" for _ in range(120)]
    out = [None, "", " \n", "one", "One", "two words", base[0], " ".join(base)]
    for _ in range(60):  # near copies with some words changed, added or cut off
        words = base[random.choice([0, 0, 0, 40]) :]
        for _ in range(random.randint(0, 6)):
            words[random.randrange(len(words))] = f"n{random.randint(0, 9999)}"
        out.append(random.choice(["  ", " ", "\n"]).join(words))
    out += [" ".join(f"x{random.randint(0, 10**6)}" for _ in range(30)) + "\n" + " ".join(base[20:34]) + " end" for _ in range(20)]
    return [*out, out[8], out[8].upper(), "same line here again\n" * 300]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_equal_brute_force(docs):
    texts = corpus()
    first = {}
    for i, t in enumerate(texts):
        w = words_of(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for r in repeats.drop_repeats(docs(texts)).collect():
        w = words_of(texts[r.doc_id])
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < r.doc_id for j in range(13)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert words_of(r.text) == [x for k, x in enumerate(w) if k not in gone]
        assert gone or r.text == texts[r.doc_id]


def test_groups_equal_brute_force(docs):
    texts = corpus()
    sets = []
    for t in texts:
        w = words_of((t or "").translate(LOWER))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, s in enumerate(sets):
        for b in range(a):
            if s and 100 * len(s & sets[b]) >= 80 * len(s | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs(texts)).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(group) - 20


def test_empty_tables_and_null_ids(docs, spark):
    assert repeats.drop_repeats(docs([])).count() == jaccard.similar_groups(docs([])).count() == 0
    text = "a b c d e f g h i j k l m n"
    rows = spark.createDataFrame([(None, text), (7, text), (7, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeats.drop_repeats(rows).collect()) == [0, 0, 14]
    assert {(r.doc_id, r.component_id) for r in jaccard.similar_groups(rows).collect()} == {(None, None), (7, 7)}
