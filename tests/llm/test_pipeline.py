import random

from tokenizers import Tokenizer

import corpus_pipeline


def made_up_text(pick, words=120):
    return " ".join("".join(pick.choice("aeioulnrst") for _ in range(pick.randint(2, 9))) for _ in range(words)) + "."


def test_each_stage_drops_what_it_should(spark, scratch):
    pick = random.Random(8)
    good = [(i, f"{made_up_text(pick)}\nFooter of the site with a few words\n{made_up_text(pick)}", "en", f"s{i % 2}", 1) for i in range(120)]
    junk = [(1000 + i, " ".join(f"{w}$$$" for w in made_up_text(pick, 50).split()), "en", "s0", 1) for i in range(60)]
    item = made_up_text(pick, 30)
    extra = [(2000, good[0][1].replace(".", "!"), "en", "s5", 1), (2001, f"{made_up_text(pick)} {item} {made_up_text(pick)}", "en", "s6", 1), (2002, None, None, None, None)]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    write(good + junk + extra, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, int(i < 1000), 0) for i, *_ in good + junk], "doc_id long, quality int, toxic int", "labels")
    write([(5, item)], "item_id long, text string", "benchmark")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns
        docs = after.cache()
        left.append({r.doc_id: r.text for r in docs.collect()})
    everything = {i for i, *_ in good + extra}
    assert {i for i in left[0] if i < 1000} == {i for i, *_ in good} and not {i for i in left[0] if 1000 <= i < 2000}
    assert "Footer" in left[0][3] and "Footer" not in left[1][3] and set(left[1]) == set(left[0])
    assert set(left[1]) - set(left[2]) == {2000} & set(left[1])
    assert set(left[2]) - set(left[3]) == {2001} and set(left[3]) <= everything
    tokens = {r.doc_id: r.text for r in corpus_pipeline.run(spark, scratch).collect()}
    assert tokens == {i: t or "" for i, t in left[3].items()}


def test_empty_tables(spark, scratch):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
