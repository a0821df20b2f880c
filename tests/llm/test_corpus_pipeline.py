from collections import defaultdict

import corpus_pipeline
import pyarrow as pa
from test_models import corpus, spoil
from tessera.llm.bpe import tokenizer_spec
from tessera.llm.packing import WordTokenizer


def test_stages(spark, tmp_path):
    docs = corpus(spark, 700).selectExpr("doc_id", "text", "lang", "'s' || doc_id % 3 AS source", "length(text) AS n_chars", "quality", "1.0D AS score").collect()
    rows = [tuple(r) for r in docs]
    good = max((r for r in rows if r[5] == 1), key=lambda r: r[4])
    near = good[1].rsplit(" ", 1)[0]
    rows += [(5000, good[1], "en", "s1", 1, 1, 0.0), (5000, good[1], "en", "s1", 1, 1, 0.0), (5001, near, None, None, None, 1, None), (None, None, None, None, None, 1, None),
             (5002, "", None, "s1", 0, 1, None), (5003, "123 456 789", None, "s1", 0, 1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality int, score double")
    folder = str(tmp_path)
    table.write.parquet(folder + "/documents.parquet")
    table.where("doc_id % 2 = 0 AND doc_id < 5000").select("doc_id", "quality").write.parquet(folder + "/labels.parquet")

    assert len(corpus_pipeline.STAGES) == 5
    current, kept = table, [table.collect()]
    for name, stage in corpus_pipeline.STAGES[:4]:
        current = stage(spark, current, folder)
        assert current.schema.names == table.schema.names, name
        kept.append(current.collect())
        current = spark.createDataFrame(kept[-1], table.schema)
    quality, language, copies, passages = kept[1:]
    spoilt = {r.doc_id for r in docs if r.quality == 0}
    assert len(spoilt & {r.doc_id for r in quality}) <= 0.03 * len(spoilt)
    assert len({r.doc_id for r in docs} - spoilt - {r.doc_id for r in quality}) <= 0.03 * len(docs)
    assert not {None, 5002, 5003} & {r.doc_id for r in language} and len(language) > 0.95 * len(quality) - 5
    assert good[0] in {r.doc_id for r in copies} and 5000 not in {r.doc_id for r in copies}
    assert len({r.doc_id for r in copies}) == len(copies) == len(passages)

    pieces = corpus_pipeline.pack_texts(spark, current, folder).collect()
    texts = defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, p.ids))
    tokenizer = WordTokenizer(tokenizer_spec("word_bpe_49k.json"))
    for r in passages:
        assert b"".join(i for _, i in sorted(texts[r.doc_id])) == tokenizer.encode(pa.array([r.text.encode()]), 2)[0].as_py()
    assert spoil("a b") == "a### b###"


def test_run_returns_packed_pieces(spark, tmp_path):
    table = corpus(spark, 120).selectExpr("doc_id", "text", "lang", "'x' AS source", "length(text) AS n_chars", "quality")
    table.drop("quality").write.parquet(str(tmp_path / "documents.parquet"))
    table.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(corpus_pipeline.run(spark, str(tmp_path)).columns)


def test_only_wanted_languages_stay(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    everything, german = corpus_pipeline.keep_known_languages(spark, docs, sf0001), corpus_pipeline.keep_known_languages(spark, docs, sf0001, ["de"])
    count = lambda t: {r.lang: r["count"] for r in t.groupBy("lang").count().collect()}
    assert count(everything)["de"] >= count(german)["de"] > 0.8 * count(everything)["de"]
    assert german.where("lang <> 'de'").count() < 0.1 * everything.where("lang <> 'de'").count()
