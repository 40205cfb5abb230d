import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def write_tables(spark, warehouse_dir, docs, labels):
    rows = [(doc_id, text, len(text or "")) for doc_id, text in docs]
    docs_df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string, n_chars long", rows)
    )
    pq.write_table(docs_df.toArrow(), warehouse_dir / "documents.parquet")
    pq.write_table(
        create_df(spark, "doc_id long, toxic int", labels).toArrow(),
        warehouse_dir / "labels.parquet",
    )
    return str(warehouse_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    # The insult and the password are synthetic.
    clean = [(n, generate_text(80, n)) for n in range(60)] + [
        (None, generate_text(80, 60)),
        (61, generate_text(9000, 61)),
    ]
    toxic = [(n, f"{generate_text(80, n)} you blorgface") for n in range(100, 140)]
    low_quality = [
        (200, None),
        (201, ""),
        (202, "buy now " * 50),
        (203, generate_text(80, 203).upper()),
    ]
    duplicates = [clean[0], (300, clean[1][1]), (301, clean[-1][1] + " end")]
    with_secrets = [(400, f"{generate_text(80, 400)} password: hunter22")]
    labels = [(doc_id, 0) for doc_id, _ in clean] + [
        (doc_id, 1) for doc_id, _ in toxic[:30]
    ]
    warehouse_dir = write_tables(
        spark, tmp_path, clean + toxic + low_quality + duplicates + with_secrets, labels
    )

    redacted = [(400, f"{generate_text(80, 400)} [REDACTED]")]
    expected_by_stage = [
        clean + toxic + duplicates + with_secrets,
        clean + duplicates + with_secrets,
        clean + with_secrets,
        clean + redacted,
    ]
    docs_df = spark.read.parquet(f"{warehouse_dir}/documents.parquet")
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs_df, warehouse_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert_rows_equal(
            docs_df,
            [
                (doc_id, text, len(text), *["extra"] * len(CONFLICTING_COLUMNS))
                for doc_id, text in expected
            ],
        )

    first_chunks_df = corpus_pipeline.run(spark, warehouse_dir).filter(
        "piece = 0 AND sequence_id IS NOT NULL"
    )
    assert_rows_equal(
        first_chunks_df.select("doc_id"),
        [(doc_id,) for doc_id, _ in expected_by_stage[-1]],
    )


def test_empty_corpus_produces_empty_packing_plan(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
