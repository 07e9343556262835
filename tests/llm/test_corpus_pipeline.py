import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root):
    folder = str(data_root / "odd")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, folder).toArrow())
        assert kept.columns == documents.columns and 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.where("size(ids) = length").count() == packed.count()


def test_wrong_and_missing_languages_are_set(spark):
    english, german = "the river runs under the yellow bridge and " * 5, "der fluss läuft unter der gelben brücke und " * 5
    rows = [*[(i, english, "en") for i in range(9)], *[(i, german, "de") for i in range(10, 19)],
            (20, english, "de"), (21, german, None), (22, "12 !?", "en")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found == {i: "en" if text == english else "de" for i, text, _ in rows if i != 22}


def test_one_row_of_each_group_stays(spark):
    one, other, lone = ("first text of six plain words", "quite another text with other words", "a third one that nobody repeats here")
    rows = [(7, one), (3, one), (3, one), (None, one), (3, other), (None, other), (None, lone), (None, lone), (9, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").toArrow()
    assert set(zip(*kept.to_pydict().values())) == {(3, one), (3, other), (None, lone), (9, None)}
    assert kept.num_rows == 4
