"""Each stage decides on single rows, also where ids repeat or are null."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import drop_copies, drop_leaks, drop_near_copies, run, select_good
from ledgerlens.session import work_folder
from tests.llm.conftest import made_up_text


def test_stages_with_repeated_rows_and_null_ids(spark):
    a, b, c, d = (made_up_text(40 + i, 60) for i in range(4))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, c), (None, c), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    folder = work_folder(spark, "test_pipeline")
    spark.createDataFrame([(0, " ".join(d.split()[10:40]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    def left(stage) -> Counter:
        return Counter((r["doc_id"], r["text"]) for r in stage(spark, docs, folder).collect())

    assert left(select_good) == Counter(rows)
    assert left(drop_copies) == left(drop_near_copies) == Counter([(1, a), (2, b), (None, c), (None, d)])
    assert left(drop_leaks) == Counter(rows[:-1])


def test_columns_named_like_keys_are_left_alone(spark):
    a, b = made_up_text(50, 60), made_up_text(51, 60)
    docs = spark.createDataFrame([(1, a, 0), (2, a, 0), (3, b, 0), (4, b, 0)], "doc_id long, text string, row_key int")
    assert sorted(r["doc_id"] for r in drop_copies(spark, docs, "").collect()) == [1, 3]
    assert sorted(r["doc_id"] for r in drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_whole_pipeline_packs_what_it_keeps(spark):
    """Also where the tables are empty."""
    texts = [made_up_text(60 + i, 80) for i in range(6)]
    for rows in ([(i, t) for i, t in enumerate([*texts, texts[0], None])], []):
        folder = work_folder(spark, "test_pipeline")
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(0, " ".join(texts[1].split()[10:40]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        assert sorted(r["doc_id"] for r in run(spark, folder).collect()) == ([0, 2, 3, 4, 5, 7] if rows else [])
