"""Toxicity on invented texts in which a few made-up words mark the toxic ones."""

import random

from retailstar.llm.toxicity import fit, fit_documents, toxicity


def test_held_out_documents(spark):
    rng = random.Random(8)
    words, bad = ["".join(rng.choices("abdeiklnorst", k=rng.randint(2, 8))) for _ in range(400)], ["grumph", "snarkle", "blorg"]
    rows = []
    for i in range(700):
        text, toxic = rng.choices(words, k=rng.choice([4, 30, 200])), int(rng.random() < 0.25)
        for _ in range(rng.randint(1, 3) if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(bad))
        rows.append((i, " ".join(text), toxic))
    odd = [(900, None, None), (901, "", 0), (902, "?!", None), (903, " ".join(rng.choices(words, k=3000)) + " Blorg", None), (None, "blorg", 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int").repartition(3)
    network = fit_documents(docs.filter("doc_id % 3 <> 1"))
    got = {r.doc_id: r.score for r in toxicity(docs, network).collect()}
    held_out = [r for r in rows if r[0] % 3 == 1]
    right = sum((got[i] >= 0.7) == bool(toxic) for i, _, toxic in held_out)
    assert right >= 0.97 * len(held_out)
    assert max(got[900], got[901], got[902]) < 0.1 and got[903] >= 0.7 and got[None] >= 0.7
    assert toxicity(docs.limit(0), network).count() == 0
    assert all(0 <= r.score <= 1 for r in toxicity(docs, fit([], [])).collect())
