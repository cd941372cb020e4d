"""The corpus pipeline from end to end, over texts made up here."""

import random

import corpus_pipeline

VOCABULARY = {"en": "the of and house water tree walks slowly under green sky with old friends near river".split(),
              "fr": "le la des maison eau arbre marche lentement sous ciel vert avec vieux amis rivière où".split()}


def test_every_stage(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, rng.choice(["web", "books", None]), lang, " ".join(rng.choices(VOCABULARY[lang], k=80)))
            for i, lang in enumerate(["en", "fr"] * 60)]
    texts = [r[3] for r in rows]
    rows += [(200, "web", "en", texts[0].upper()), (201, "web", None, None), (202, "web", None, "12 345 -- 6")]
    docs = spark.createDataFrame([(*r, len(r[3] or ""), "kept", 1.0) for r in rows],
                                 "doc_id long, source string, lang string, text string, n_chars long, "
                                 "keep_id string, score double")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert not ids & {0, 201, 202}  # the copy with the larger id stays; texts without letters go
    assert len(ids) > 100 and 200 in ids
    places = {}
    for r in packed:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        ends = [at + length for at, length in sorted(spans)]
        assert [at for at, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 4096

    kept = docs
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
