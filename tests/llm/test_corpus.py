"""Stages of the corpus pipeline on small tables."""

import corpus_pipeline
import pytest

from retention.llm import bpe
from tests.llm.test_texts import sentences


@pytest.fixture
def corpus(spark, tmp_path):
    """Writes the pipeline's tables and returns their folder."""

    def write(docs, toxic=(), items=()):
        tables = {
            "documents": spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars int, score string"),
            "labels": spark.createDataFrame(list(toxic), "doc_id long, toxic int"),
            "benchmark": spark.createDataFrame(list(items), "item_id long, text string"),
        }
        for name, table in tables.items():
            table.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_all_stages_take_effect(spark, corpus):
    # Made-up insults and credentials.
    clean = sentences(20, 120)
    toxic = [v + " you rotten scoundrel" for v in sentences(21, 60)]
    item = sentences(22, 1, 20)[0]
    values = dict(enumerate(clean + toxic))
    values |= {500: clean[3] + " end", 501: clean[4] + " " + item.upper(), 502: sentences(23, 1)[0] + " password: abc123def beta", 503: None, 504: "", 505: "Ünïcödé 漢字 😀"}
    docs = [(i, v, "web", len(v or ""), "x") for i, v in values.items()]
    folder = corpus(docs, [(i, int(i >= 120)) for i in range(170)], [(1, item), (2, None)])
    stage = dict(corpus_pipeline.STAGES)
    frame = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda rows: {r.doc_id for r in rows.collect()}
    assert ids(frame) - ids(stage["toxicity"](spark, frame, folder)) == set(range(120, 180))
    assert ids(frame) - ids(stage["decontamination"](spark, frame, folder)) == {501}
    masked = {r.doc_id: r for r in stage["secrets"](spark, frame, folder).collect()}
    assert masked.keys() == values.keys() and {i for i in values if masked[i].text != values[i]} == {502}
    assert masked[502].text == values[502].replace("password: abc123def", "[secret]") and masked[502].n_chars == len(masked[502].text)
    done = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert done.keys() == values.keys() - set(range(120, 180)) - {500, 501}
    texts = {i: v.decoded for i, v in ((r.doc_id, r) for r in bpe.decode_tokens(spark.createDataFrame(list(done.values()))).collect())}
    assert all(r.intact for r in done.values()) and texts == {i: masked[i].text or "" for i in done}


def test_empty_tables_pass_all_stages(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).count() == 0


def test_one_row_of_each_class_of_near_duplicates_stays(spark):
    one, two, three, four = sentences(10, 4)
    rows = [(1, one)] * 5 + [(2, one + " end"), (2, two), (None, three), (4, three), (None, four), (None, four), (6, ""), (6, ""), (7, None), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, "web", v) for i, v in rows], "doc_id long, source string, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    wanted = [(1, one), (2, two), (4, three), (None, four), (6, ""), (7, None), (None, None), (None, None)]
    assert sorted(map(repr, [(r.doc_id, r.text) for r in kept.collect()])) == sorted(map(repr, wanted))
