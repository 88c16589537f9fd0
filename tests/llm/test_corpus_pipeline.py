import random

import corpus_pipeline
from tripflow.llm.tables import read_table, staged

# Names that the stages use themselves for columns of their own.
EXTRA = ["found", "judged", "mix", "copy", "text_key", "measured", "size", "items"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in EXTRA)


def write_tables(spark, folder, texts):
    rows = [(doc, text, "en" if doc else None, source, *[f"{c} {doc}" for c in EXTRA]) for doc, text, source in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(doc, int("$" not in text), 0) for doc, text, _ in texts if doc and text]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    item = (1, "one two three four five six seven eight nine ten eleven twelve")
    spark.createDataFrame([item], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {row[0]: row for row in rows}


def prose(draw, n=60):
    return " ".join(draw.choice("abcdefghij") * draw.randint(2, 6) + str(draw.randint(0, 9)) for _ in range(n))


def test_stages_keep_columns_and_drop_what_they_should(spark, scratch_dir):
    draw = random.Random(3)
    good = [(k, prose(draw), draw.choice(["web", "books", None])) for k in range(1, 121)]
    junk = [(k, "$ | $ # buy! " * 20 + prose(draw, 5), "web") for k in range(200, 230)]
    leaked = (300, prose(draw, 30) + " One two three four five six seven eight nine TEN " + prose(draw, 30), "web")
    odd = [(301, None, None), (302, "", "web"), (None, prose(draw), "web"), (303, "short", "web")]
    near = (304, good[0][1] + " more", "web")
    written = write_tables(spark, scratch_dir, good + junk + [leaked, near, *odd, good[1], good[1]])
    docs, left = read_table(spark, scratch_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, scratch_dir), "stage")
        if name != "shards":
            rows = [tuple(r) for r in docs.collect()]
            assert docs.columns == list(SCHEMA.replace(" string", "").replace(" long", "").split(", "))
            assert all(row == written[row[0]] for row in rows), name
            left.append([row[0] for row in rows])
    kept = {k for k, _, _ in good}
    judged, single, clean, mixed = left
    assert len(kept - set(judged)) <= 6 and {300, 304, None} <= set(judged)
    assert not set(judged) & {*range(200, 230), 301, 302, 303}
    assert sorted(single, key=str) == sorted(set(judged) - {304}, key=str)
    assert set(clean) == set(single) - {300}
    assert set(mixed) <= set(clean) and len(mixed) > len(clean)
    shards = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted((r.doc_id for r in shards), key=str) == sorted(mixed, key=str)


def test_no_documents(spark, scratch_dir):
    write_tables(spark, scratch_dir, [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
