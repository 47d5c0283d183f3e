"""Every stage of the corpus pipeline on made-up documents: what goes, what stays, odd rows and empty tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

STAGES = dict(pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string, value string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with one benchmark item of thirty invented words."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(1)
    item = " ".join("".join(rng.choice("bcdfglmaeiou") for _ in range(6)) for _ in range(30))
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, item


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 8))) for _ in range(700)]
    return [" ".join(rng.choice(words) for _ in range(60)) for _ in range(30)]


def table(spark, rows):
    """Documents with columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, t, "xx", "made up", len(t) if t is not None else None, "a", "b", "c") for i, t in rows], COLUMNS)


def left(stage, spark, docs, folder):
    found = STAGES[stage](spark, docs, folder[0])
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = found.collect()
    assert all((r.kept, r.score, r.value) == ("a", "b", "c") for r in rows)
    return sorted((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in rows)


def expected(rows):
    return sorted((i is not None, i or 0, t or "") for i, t in rows)


def test_documents_without_a_language_go(spark, folder, texts):
    clean = list(enumerate(texts)) + [(None, texts[3])]
    assert left("language", spark, table(spark, [*clean, (90, None), (91, ""), (92, "12 34 !")]), folder) == expected(clean)


def test_one_document_of_each_group_stays(spark, folder, texts):
    clean = [*enumerate(texts), (80, ""), (81, None), (82, "")]
    copies = [(90, texts[0]), (91, texts[5] + " more"), (92, texts[0].upper())]
    assert left("near_duplicates", spark, table(spark, [*clean, *copies]), folder) == expected(clean)


def test_a_row_that_comes_several_times_stays_once(spark, folder, texts):
    clean = list(enumerate(texts))
    again = [(7, texts[7])] * 3 + [(90, texts[7])]
    assert left("near_duplicates", spark, table(spark, [*clean, *again]), folder) == expected(clean)


def test_documents_with_benchmark_items_go(spark, folder, texts):
    clean = [*enumerate(texts), (80, ""), (81, None), (None, texts[2])]
    leaks = [(90, f"{texts[1]} {folder[1]} {texts[2]}"), (91, folder[1].upper())]
    assert left("benchmark_leaks", spark, table(spark, [*clean, *leaks]), folder) == expected(clean)


def test_personal_data_is_masked_and_all_documents_stay(spark, folder, texts):
    clean = [*enumerate(texts), (80, ""), (81, None), (81, None), (None, texts[2])]
    # an invented address
    docs = table(spark, [*clean, (90, "write to a.b@example.org today")])
    assert left("personal_data", spark, docs, folder) == expected([*clean, (90, "write to <email> today")])
    assert STAGES["personal_data"](spark, docs, folder[0]).where("doc_id = 90 and n_chars = length(text)").count() == 1


def test_token_ids_decode_to_the_text(spark, folder, texts):
    rows = [*enumerate(texts), (80, ""), (81, None), (None, texts[2])]
    found = STAGES["tokens"](spark, table(spark, rows), folder[0])
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.text) for r in found.collect()) == expected(rows)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1  # Python workers a task
    assert found.where(F.size("token_ids") != F.col("n_tokens")).count() == 0


@pytest.mark.parametrize("stage", list(STAGES))
def test_empty_tables(spark, folder, stage):
    assert STAGES[stage](spark, table(spark, []), folder[0]).count() == 0


def test_the_whole_pipeline(spark, folder, texts):
    rows = [*enumerate(texts), (90, texts[0]), (91, f"{texts[1]} {folder[1]}"), (92, None), (93, texts[4][:200] + " a.b@example.org")]
    table(spark, rows).write.parquet(f"{folder[0]}/documents.parquet")
    found = {r.doc_id: r.text for r in pipeline.run(spark, folder[0]).collect()}
    assert found == dict(enumerate(texts)) | {93: texts[4][:200] + " <email>"}
