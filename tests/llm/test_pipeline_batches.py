"""The corpus stages hand long texts to Python in small batches, also when the caller writes their results."""

import pyarrow as pa

import corpus_pipeline


def test_results_of_a_stage_move_in_small_batches(spark):
    docs = spark.createDataFrame([(k, "some words " * 10_000, None, "made up", 110_000) for k in range(40)],
                                 "doc_id long, text string, lang string, source string, n_chars long").coalesce(1)
    kept = corpus_pipeline.known_language(spark, docs, "")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    found = [r["size"] for r in kept.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 4_000_000 and max(found) < 2_000_000
