"""Held-out accuracy of the lexicon, folding and exceptions, on texts made up for the tests."""

from __future__ import annotations

import random

from tessera.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, fold, score_toxicity, train_toxicity

# Stand-ins for insults: made-up words that the labels mark.
BAD = ["grobnak", "vilzutter", "snarfel"]


def made_up(seed: int, n: int):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abdeghilmnoprstu") for _ in range(rng.randint(2, 8)))
    common = [word() for _ in range(300)]
    for _ in range(n):
        toxic = rng.random() < 0.3
        words = [rng.choice(common) for _ in range(rng.randint(20, 200))]
        if toxic:
            for _ in range(max(2, len(words) // 40)):
                words.insert(rng.randrange(len(words)), rng.choice(BAD))
        yield " ".join(words), int(toxic)


def test_held_out_accuracy_and_disguises():
    texts, labels = zip(*made_up(1, 500), strict=True)
    model = fit_toxicity(list(texts), list(labels))
    right = [(model.score(t) >= 0.7) == bool(y) for t, y in made_up(2, 500)]
    assert sum(right) >= 0.97 * len(right)
    disguised = "you gr0bn4k and snаrfеl with all the róse " * 3
    assert fold("Gr0bn4k а​É") == "grobnak ae" and model.score(disguised) >= 0.7


def test_exceptions_take_weight_back():
    model = ToxicityModel(((" snarf", 5.0),), ((" snarfling ", -5.0),), 2.0, 5.0)
    assert model.density("a snarfling plant") == 0 < model.density("a snarf plant")


def test_tables(spark):
    rows = [(i, t, y, "clash") for i, (t, y) in enumerate(made_up(3, 300))]
    odd = [(900, None, None, None), (901, "", None, None), (None, "\t", None, None), (5, rows[5][1], None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, y int, score string").drop("y")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(900, 1), (None, 1), (7000, 0), (901, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) + 4 and all(0 <= r.score <= 1 for r in scores)
    kept = {r.doc_id for r in drop_toxic(docs, model).collect()}
    assert {900, 901, None} <= kept
    assert sum((i in kept) != bool(y) for i, _, y, _ in rows) >= 290
    nothing = train_toxicity(docs.limit(0), labels)
    assert nothing.score("grobnak") < 0.7 and score_toxicity(docs.limit(0), nothing).count() == 0


def test_terms_beside_punctuation_and_exceptions_of_two_words():
    clean = [f"calm day {i} at snarf creek, all good" for i in range(20)]
    toxic = [f"you {i} are a snarf and nothing else" for i in range(300)]
    clean += [f"an ordinary line about thing {i} with words" for i in range(4000)]
    model = fit_toxicity(clean + toxic, [0] * len(clean) + [1] * len(toxic))
    assert model.density('"snarf"') == model.density("(snarf)") == model.density("snarf") > 0
    assert model.density("near snarf creek") == model.density("near snarf, creek!") == 0
