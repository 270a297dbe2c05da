import random

import numpy as np
import pytest

import corpus_pipeline
from fundledger.llm.bpe import ForcedBoundaryBpe, read_vocabulary


@pytest.fixture
def folder(spark, tmp_path):
    """Documents, labels and a benchmark made up for the test: 80 clean texts,
    and 1000+ copies, 2000+ junk, 3000+ shared passages, 4000+ leaks."""
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(n))
    clean = {i: text(rng.randint(60, 200)) for i in range(80)}
    passage, question = text(70), text(30)
    clean[7] += " " + passage
    rows = dict(clean)
    rows |= {1000 + i: clean[i] for i in range(10)}
    rows |= {2000 + i: clean[i].replace(" ", " ### ") for i in range(20, 60)}
    rows |= {3000 + i: f"{text(90)} {passage} {text(80)}" for i in range(5)}
    rows |= {4000 + i: f"{text(60)} {question} {text(60)}" for i in range(5)}
    rows |= {5000: None, 5001: "", 5002: "few words"}
    table = [(i, t, "en", "s", len(t or "")) for i, t in rows.items()] + [(None, text(40), None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(table + table[3:4], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(not 2000 <= i < 3000), 0) for i in rows], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), rows, passage


def test_every_stage_takes_effect_and_clean_texts_pass(spark, folder):
    path, rows, passage = folder
    encoded = corpus_pipeline.run(spark, path).collect()
    bpe = ForcedBoundaryBpe(read_vocabulary())
    texts = {r.doc_id: bpe.decode(r.ids) for r in encoded}
    assert len(encoded) == len(texts)
    assert set(texts) == set(range(80)) | set(range(3000, 3005)) | {None}
    assert all(texts[i] == rows[i] for i in range(80))
    for i in range(3000, 3005):
        assert passage not in texts[i]
        assert np.isclose(len(texts[i].split()), 170, atol=3)


def test_stages_take_empty_and_repeated_rows(spark, folder):
    path, rows, _ = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for some in (docs.limit(0), docs.filter("doc_id IN (3, 5000) OR doc_id IS NULL")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, some, path).columns == docs.columns
            assert stage(spark, some, path).count() <= some.count()
        assert corpus_pipeline.STAGES[-1][1](spark, some, path).count() == some.count()


def test_rows_without_an_id_of_their_own_are_judged_one_by_one(spark, folder, tmp_path):
    path, rows, _ = folder
    leak = rows[4000]
    table = [(None, leak), (None, rows[1]), (None, rows[1]), (7, leak), (7, rows[2]), (8, rows[3])]
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in table],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/shared_ids.parquet")
    docs = spark.read.parquet(f"{tmp_path}/shared_ids.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, docs, path).collect()
    assert sorted((str(r.doc_id), r.text) for r in clean) == sorted((str(i), t) for i, t in table if t != leak)
    single = corpus_pipeline.drop_near_duplicates(spark, docs, path).collect()
    assert sorted(r.text for r in single) == sorted({t for _, t in table})
