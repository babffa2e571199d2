from starling.llm.mixing import apply_mix, mix_sources


def test_documents_are_taken_whole(spark):
    rows = [(k, "word " * (1 + k * 37 % 90), ["a" if k % 3 else "b"], 7) for k in range(9000)]
    rows += [(9000, None, ["a"], 7), (9001, " \n", ["b"], 7), (9002, "", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>, taken int")
    mix = mix_sources(docs, lambda names: {name: float(1 + 4 * (name == "b")) for name in names}, slack=0.002)
    got = mix.collect()
    assert len(got) == len(rows) and all(r.taken in (0, r.size, 2 * r.size) for r in got)
    for name in "ab":
        own = [r for r in got if r.sources == [name]]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 45  # half of the longest document
    text = {row[0]: row[1] for row in rows}
    assert all(row.text == text[row.doc_id] for row in apply_mix(docs, mix).collect())


def test_a_long_document_is_cut_where_the_target_would_be_missed_by_far(spark):
    docs = spark.createDataFrame([(1, "long " * 1000, ["a"]), (2, "word " * 1000, ["b"])], "doc_id long, text string, sources array<string>")
    taken = {r.doc_id: r.taken for r in mix_sources(docs, lambda names: dict.fromkeys(names, 1.0), slack=0.002).collect()}
    assert taken == {1: 1500, 2: 1500}
