from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from barloom.llm import arrays, word_blocks
from barloom.llm.columns import text_or_empty
from barloom.llm.word_blocks import BlockContent, Lexicon
from tests.llm import corpus


def hashes_of(text):
    words = pa.array(corpus.split_words(text), pa.string())
    return arrays.hash_strings(words).view(np.int64).tolist()


def test_block_encoding_round_trips_and_is_independent_of_batch_size(monkeypatch):
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 500)
    texts = ["", " \n", *(corpus.generate_text(n, n * 5) for n in range(30)), "É.", ""]
    keys = [bytes([n]) for n in range(len(texts))]
    rows = pa.record_batch(
        {"shard": np.arange(len(texts)) // 11, "key": keys, "text": texts}
    )

    def encode_in_batches(batch_size):
        batches = (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        )
        return pa.concat_batches(list(word_blocks._encode_blocks(batches)))

    blocks, hashes_by_key = encode_in_batches(100), {}
    assert blocks == encode_in_batches(3)
    assert len(set(blocks["block"].to_pylist())) == len(blocks) > 10
    for block in blocks.to_struct_array():
        lexicon = Lexicon.read(block["lexicon"])
        content = BlockContent.read(block["content"])
        hashes_per_text = np.split(lexicon.hashes[content.words], content.offsets[1:-1])
        hashes_by_key |= dict(
            zip(content.keys.to_pylist(), map(list, hashes_per_text), strict=True)
        )
    assert hashes_by_key == dict(zip(keys, map(hashes_of, texts), strict=True))


def test_word_counts_match_reference_on_edge_cases(spark):
    docs = corpus.documents(spark, corpus.make_edge_case_rows())
    input_columns = {
        "text": text_or_empty(),
        "key": F.lit(b""),
        "shard": F.spark_partition_id(),
    }
    texts = docs.withColumns(input_columns)
    expected = Counter(
        word for row in corpus.make_edge_case_rows() for word in hashes_of(row[1])
    )
    counts = word_blocks.word_counts(word_blocks.encode(texts))
    assert dict(counts.select("word", "count").collect()) == expected
    assert word_blocks.count_total_words(texts) == expected.total()
