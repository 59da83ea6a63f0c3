import hashlib
from collections import Counter

import corpus_pipeline
from tests.llm import corpus


def test_each_stage_transforms_input_and_handles_edge_case_rows(spark, tmp_path):
    passage = corpus.generate_text("passage", 60)
    rows = [
        (n, corpus.generate_text(n, 150), "en", f"source{n % 3}") for n in range(120)
    ]
    rows += [
        (200, rows[0][1].upper()),
        (201, rows[1][1]),
        (202, corpus.edited(rows[2][1], 0, 1)),
    ]
    rows += [
        (n, f"{corpus.generate_text(n, 90)} {passage}") for n in (203, 204)
    ] + corpus.make_edge_case_rows()
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    stage_outputs = []
    for stage_index, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, "unused")
        assert stage_index == 4 or result.dtypes == docs.dtypes
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(corpus.records(docs))

    input_ids = Counter(row[0] for row in rows)
    filtered_ids, deduped_ids, trimmed_ids, mixed_ids, encoded_ids = (
        Counter(row["doc_id"] for row in output) for output in stage_outputs
    )
    assert input_ids - filtered_ids == Counter([200, 9001, 9002, 9003])
    assert filtered_ids - deduped_ids == Counter([201, 202, 9006])
    assert trimmed_ids == deduped_ids
    assert {
        row["doc_id"] for row in stage_outputs[2] if row not in stage_outputs[1]
    } == {203, 204}
    for row in stage_outputs[2]:
        assert passage[:200] not in row["text"] and row["n_chars"] == len(row["text"])
    assert (
        all(row in stage_outputs[2] for row in stage_outputs[3]) and mixed_ids[0] == 2
    )
    assert encoded_ids == mixed_ids
    digests = Counter(
        hashlib.sha256(row["text"].encode()).hexdigest() for row in stage_outputs[3]
    )
    assert Counter(row["decoded_sha256"] for row in stage_outputs[4]) == digests
    corpus.assert_conflicting_columns_preserved(stage_outputs[3])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus.documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
