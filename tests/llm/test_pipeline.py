import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from adfunnel.session import create_small_df
from adfunnel.sources.scratch import materialize
from tests.support import run_sql_to_pandas

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = """
SELECT min(text) AS text FROM documents JOIN labels USING (doc_id)
WHERE quality = 1 AND n_chars > 2000 AND NOT regexp_matches(text, '[0-9]')
  AND NOT EXISTS (FROM benchmark WHERE contains(documents.text, benchmark.text))
GROUP BY lang ORDER BY lang
"""


def test_each_stage_removes_only_targeted_content(spark, medium_data):
    clean_texts = run_sql_to_pandas(medium_data, CLEAN_TEXTS).text.tolist()
    benchmark_item = pq.read_table(f"{medium_data}/benchmark.parquet")["text"][
        0
    ].as_py()
    # Synthetic cases: low-quality text, a near-duplicate, a benchmark leak and an email address.
    low_quality_text = clean_texts[0].upper().replace(" ", "!! ")
    pii_text = f"{clean_texts[2]} jo@example.com"
    texts = [
        clean_texts[0],
        low_quality_text,
        f"{clean_texts[0]} again",
        f"{benchmark_item} {clean_texts[1]}",
        pii_text,
    ]
    rows = [(n, text, None, None, len(text)) for n, text in enumerate(texts)]
    docs = create_small_df(spark, [*rows, rows[0]], SCHEMA).withColumn(
        "score", F.lit("clash")
    )
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"]
        docs = materialize(stage(spark, docs, medium_data), name)
        doc_ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())
    assert list(doc_ids_by_stage.values()) == [
        [0, 0, 2, 3, 4],
        [0, 3, 4],
        [0, 4],
        [0, 4],
        [0, 4],
    ]
    for row, text in zip(
        docs.orderBy("doc_id").collect(), [clean_texts[0], f"{clean_texts[2]} [EMAIL]"]
    ):
        assert (row.text, row.n_chars, row.score) == (
            text,
            len(text),
            "clash",
        ) and row.round_trip


def test_each_stage_handles_null_rows_and_empty_input(spark, small_data):
    docs = create_small_df(spark, [(None,) * 5, (1, "", None, None, 0)], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_data).count() in (
            (0, 2) if name == "quality" else (2,)
        )
        assert stage(spark, docs.limit(0), small_data).isEmpty()


def test_pipeline_retains_most_documents_and_token_ids_round_trip(spark, small_data):
    result = corpus_pipeline.run(spark, small_data).toArrow().to_pandas()
    n_documents = pq.read_metadata(f"{small_data}/documents.parquet").num_rows
    assert 0.6 * n_documents < len(result) < n_documents
    assert result.round_trip.all() and result.doc_id.is_unique and result.text.is_unique
