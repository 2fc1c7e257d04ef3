"""The corpus pipeline from documents to sequences, on odd and on empty tables."""

from collections import defaultdict

import corpus_pipeline
from accesslake.llm import tokens
from accesslake.session import scratch_path
from tests.support import tables_dir


def test_sequences_hold_the_remaining_texts(spark):
    out = scratch_path(spark, "pipeline-test")
    places = corpus_pipeline.run(spark, tables_dir("odd"), out).collect()
    docs = spark.read.parquet(f"{out}/4-benchmark-decontamination")
    before = spark.read.parquet(f"{tables_dir('odd')}/documents.parquet")
    assert docs.columns == before.columns and 0 < docs.count() < before.count()

    encoder = tokens.encoder(tokens.tokenizer_file())
    sizes = [len(encoder.tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in docs.collect()]
    assert sum(p["length"] for p in places) == sum(sizes)
    sequences = defaultdict(list)
    for p in places:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= corpus_pipeline.SEQUENCE_TOKENS


def test_empty_tables(spark):
    folder = scratch_path(spark, "empty-tables")
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables_dir('odd')}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
