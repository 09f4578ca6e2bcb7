"""Stages of the corpus pipeline on rows that repeat an id or have none."""

import corpus_pipeline

LAYOUT = "doc_id bigint, text string, n_chars bigint"


def after(spark, stage, rows):
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], LAYOUT)
    return sorted(((r["doc_id"] or 0, r["text"]) for r in stage(spark, docs, "").collect()))


def test_one_row_stays_for_each_text(spark):
    rows = [(1, "x y")] * 3 + [(None, "x y"), (None, "no id"), (None, "no id"), (1, "other")]
    assert after(spark, corpus_pipeline.drop_copies, rows) == [(0, "no id"), (1, "other"), (1, "x y")]


def test_secrets_are_hidden_in_every_row(spark):
    # made-up secrets
    rows = [(None, "token = abcdefgh1234"), (3, "see password: qwertzui55"), (3, "a plain text that stays whole")]
    assert after(spark, corpus_pipeline.hide_secrets, rows) == [(0, "[secret]"), (3, "a plain text that stays whole"), (3, "see [secret]")]


def test_near_copies_go_by_text(spark):
    base = " ".join(f"w{k}" for k in range(90))
    rows = [(2, base), (None, base + " end"), (5, base + " stop"), (5, "a text of its own under an id used twice")]
    assert after(spark, corpus_pipeline.drop_near_copies, rows) == [(2, base), (5, rows[3][1])]


CLASHING = ("row", "row_key", "kept_key", "row_number", "shared_id", "dropped_number", "found_blob", "found_spans", "blob", "spans", "count", "key", "a.b")


def test_columns_pass_all_stages_unchanged(spark):
    # made-up secret
    texts = ["token = abcdefgh1234 " + " ".join(f"w{k}" for k in range(30)), "one text", "one text", "another text", None]
    docs = spark.createDataFrame([(i, t, 0, *(f"{c}{i}" for c in CLASHING)) for i, t in enumerate(texts)], LAYOUT + "".join(f", `{c}` string" for c in CLASHING))
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.hide_secrets):
        docs = stage(spark, docs, "")
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(rows) == [0, 2, 3, 4] and docs.columns == ["doc_id", "text", "n_chars", *CLASHING]
    assert all(r[c] == f"{c}{i}" for i, r in rows.items() for c in CLASHING) and rows[0]["text"].startswith("[secret] w0")


def write_tables(spark, folder, documents, labels):
    spark.createDataFrame(documents, LAYOUT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_whole_run(spark, scratch):
    # made-up texts: insults, a secret, exact and near copies
    insult, base = "you utter scum and filth go away", " ".join(f"w{k}" for k in range(90))
    texts = [f"{insult} {k}" for k in range(60)] + [f"a fine day in the garden number {k}" for k in range(60)] + [base, base, base + " end", "password: qwertzui55", None]
    write_tables(spark, scratch, [(i, t, len(t or "")) for i, t in enumerate(texts)], [(i, 1, int(i < 60)) for i in range(120)])
    pieces = corpus_pipeline.run(spark, scratch).toPandas()
    assert set(pieces.doc_id) == {*range(60, 120), 121, 123, 124} and pieces.groupby("sequence_id").length.sum().max() <= 2048


def test_run_on_empty_tables(spark, scratch):
    write_tables(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
