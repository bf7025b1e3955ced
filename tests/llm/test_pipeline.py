"""The whole pipeline and each of its stages over a table with odd rows."""

import os
import random

import corpus_pipeline as P
from tickscope.llm.store import stored
from tickscope.session import fresh_dir

SCHEMA = "doc_id long, text string, n_chars int, chunk string, _id int, n_words int, n_removed int, toxicity double, others string, component_id int, doc string, key string, trusted int"


def corpus():
    """Documents by what should become of them. Insults, keys and addresses are made up for the test."""
    random.seed(8)

    def prose(n):
        return " ".join(f"w{random.randint(0, 5000)}x" for _ in range(n))

    passage = prose(60)
    kept = [None, "", " \n", prose(3), *(prose(80) for _ in range(150))]
    toxic = [prose(30) + " you idiot " + prose(30) for _ in range(60)]
    copies = [kept[10]] * 3
    sharing = [prose(50) + " " + passage + " " + prose(50) for _ in range(4)]
    private = [prose(20) + f" mail a{i}@b.example.org or token = \"{random.getrandbits(160):040x}\" end" for i in range(6)]
    return kept, toxic, copies, sharing, private


def test_stages_keep_what_they_should(spark):
    kept, toxic, copies, sharing, private = corpus()
    texts = [*kept, *toxic, *copies, *sharing, *private]
    rows = [(i, t, len(t or ""), "c", 7, 8, 9, 0.9, "o", 3, "d", "k", 5) for i, t in enumerate(texts)]
    rows += [rows[20], rows[20], (None, "a text without an id", 20, *rows[0][3:])]
    folder = fresh_dir(spark, "corpus")
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    first_toxic = len(kept)
    labels = [(i, int(first_toxic <= i < first_toxic + len(toxic))) for i in range(len(texts) - len(private))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))

    seen = {}
    for name, stage in P.STAGES[:-1]:
        out = stored(stage(spark, docs, folder), name)
        assert out.schema.simpleString() == docs.schema.simpleString()
        assert {tuple(r)[3:] for r in out.collect()} == {rows[0][3:]}
        docs, seen[name] = out, out.collect()
    ids = {name: sorted(r.doc_id for r in found if r.doc_id is not None) for name, found in seen.items()}
    clean = [i for i in range(len(texts)) if not first_toxic <= i < first_toxic + len(toxic)]
    assert ids["toxicity"] == sorted([*clean, 20, 20])
    copy_ids = range(first_toxic + len(toxic), first_toxic + len(toxic) + len(copies))
    assert ids["near_copies"] == [i for i in ids["toxicity"] if i not in copy_ids]
    assert ids["repeated_passages"] == ids["personal_data"] == ids["near_copies"]
    assert all(sum(r.doc_id is None for r in found) == 1 for found in seen.values())
    final = {r.doc_id: r for r in seen["personal_data"]}
    shared = range(copy_ids.stop, copy_ids.stop + len(sharing))
    assert [len(final[i].text.split()) for i in shared] == [160, 100, 100, 100]
    assert all(final[i].text == texts[i] for i in range(len(kept)))
    assert all(final[i].text.endswith(" mail <email> or token = \"<secret>\" end") for i in range(shared.stop, len(texts)))
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in seen["personal_data"])

    pieces = P.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in seen["personal_data"]}


def test_no_labels_and_no_documents(spark):
    folder = fresh_dir(spark, "corpus")
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, 1)], "doc_id long, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    assert {r.doc_id for r in P.run(spark, folder).collect()} == {1, 2}
    assert P.drop_toxic(spark, docs.limit(0), folder).count() == 0
