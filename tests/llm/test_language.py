import random

import numpy as np

from fundledger.llm.language import ByteTagger, predict_languages, train_language_model

PARTS = {"aa": ["la", "re", "té", "mou", "eau", "que"], "bb": ["sch", "ung", "ein", "ö", "keit", "ver"],
         "cc": ["the", "ing", "wh", "and", "ly", "ou"]}


def sentence(language, rng, n):
    return " ".join("".join(rng.choices(PARTS[language], k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_accuracy_and_undetermined_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(k, rng, rng.randint(4, 80)), k) for i in range(900) for k in [rng.choice(list(PARTS))]]
    rows += [(900, "12 34", "aa"), (901, None, "aa"), (902, "", None), (None, rows[0][1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.filter("doc_id < 600"))
    got = {r.doc_id: r for r in predict_languages(docs.drop("lang"), model).collect()}
    assert np.mean([got[i].lang_pred == k for i, _, k in rows[600:900]]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert got[None].lang_pred == rows[0][2]
    assert predict_languages(docs.limit(0), model).count() == 0
    assert train_language_model(docs.limit(0)) is None
    assert {r.lang_pred for r in predict_languages(docs.limit(3), None).collect()} == {"und"}


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    tagger = ByteTagger(["a", "b"], hidden=3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    windows = rng.integers(1, 256, (4, 7)).astype(np.uint8)
    windows[0, 5:] = 0
    labels = np.array([0, 1, 1, 0])
    _, grad = tagger.gradients(windows, labels)
    for name, weight in tagger.weights.items():
        at = tuple(np.argwhere(np.abs(grad[name]) == np.abs(grad[name]).max())[0])
        losses = []
        for step in (1e-2, -2e-2):
            weight[at] += step
            losses.append(tagger.gradients(windows, labels)[0])
        weight[at] += 1e-2
        assert np.isclose((losses[0] - losses[1]) / 2e-2, grad[name][at], rtol=0.02, atol=1e-5), name


def test_whole_text_counts():
    tagger = ByteTagger(["a", "b"])
    text = bytes(range(97, 123)) * 20
    p = tagger.predict([text, text[:100], b"x"])
    assert np.allclose(p.sum(1), 1) and not np.allclose(p[0], p[1])


def test_only_letters_make_a_language(spark):
    """Fractions, raised digits and Roman numeral signs are no letters."""
    docs = spark.createDataFrame([(i, t, ("en", "fr")[i % 2]) for i, t in enumerate(["some text"] * 20 + ["½ ²", "① Ⅷ 7", "é"])],
                                 "doc_id long, text string, lang string")
    found = predict_languages(docs, train_language_model(docs)).filter("lang_pred = 'und'").collect()
    assert {r.doc_id for r in found} == {20, 21}


def test_few_labelled_documents_all_count(spark):
    rows = [(i, "some text", ("en", "fr")[i % 2] if i < 20 else None) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert train_language_model(docs, max_docs=20).languages == ["en", "fr"]
    assert train_language_model(docs.filter("lang IS NULL"), max_docs=20) is None
