import zlib
from collections import Counter

import corpus_pipeline
from tarnhouse.storage.scratch import new_shared_folder_path
from tests.llm.support import make_corpus, make_edge_case_rows, make_prose
from tests.support.checks import rows


def run(spark, records):
    data_dir = new_shared_folder_path(spark, "tables")
    make_corpus(spark, records).write.parquet(f"{data_dir}/documents.parquet")
    return corpus_pipeline.run(spark, data_dir)


def test_pipeline_applies_every_stage(spark):
    clean = [(n, make_prose(n, 200), "ab"[n % 2]) for n in range(200)]
    # Synthetic low-quality text, whitespace variants and near duplicates (one extra word), all in the 2x upsampled source.
    low_quality = [
        (1000 + n, " | ".join(make_prose(1000 + n, 80).split()), "a") for n in range(30)
    ]
    duplicates = [
        (2000 + n, text.replace(" ", "\n "), "a") for n, text, _ in clean[:20]
    ]
    near_duplicates = [(3000 + n, f"{text} more", "a") for n, text, _ in clean[20:40]]
    edge_cases = [(doc_id, text, None) for doc_id, text in make_edge_case_rows()]

    chunks = run(
        spark, clean + low_quality + duplicates + near_duplicates + edge_cases
    ).collect()

    doc_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    assert not doc_counts.keys() & {*range(1000, 4000), 9000, 9001, 9002}
    assert all(doc_counts[doc_id] == 2 for doc_id, _, _ in clean)
    assert doc_counts[9010] <= 1
    assert all(chunk.offset + chunk.length <= 2048 for chunk in chunks)
    assert all(zlib.crc32(chunk.token_ids) == chunk.ids_crc32 for chunk in chunks)
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in chunks if chunk.start == 0
    )


def test_empty_input_produces_no_sequences(spark):
    assert rows(run(spark, [])) == []
