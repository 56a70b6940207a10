"""The pipeline as a whole: what is clean stays, what is not goes, and every document has a shard."""

import os
import tempfile

import corpus_pipeline
from tests.llm.corpus import documents, prose


def test_final_rows(spark):
    item = prose(77, 40)
    rows = [(i, prose(i, 150), "ab"[i % 2]) for i in range(60)]
    rows += [(100 + i, rows[5][1], "a") for i in range(5)]
    rows += [(200, prose(200, 60) + item + prose(201, 60), "a"), (201, "zu kurz", "b"), (202, None, None), (203, "wort " * 300, "b")]
    folder = tempfile.mkdtemp(prefix="tripwise-test-")
    docs = documents(spark, rows)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, item), (2, "ba"), (3, None)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    final = corpus_pipeline.run(spark, folder)
    assert final.columns == [*docs.columns, "shard", "shard_depth"]
    kept = [r["doc_id"] for r in final.collect()]
    # One of the six copies stays; the leak, the short, the empty and the repetitive text go. The mix takes
    # documents once or twice, as it is larger than what is left.
    assert set(kept) == set(range(60)) and max(map(kept.count, kept)) <= 2
    assert final.where("shard IS NULL").count() == 0
