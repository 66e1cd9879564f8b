"""Jobs that run each corpus operator on a full table in a data directory and summarize it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import search
from adfunnel.llm.byte_bpe import ByteBpe
from adfunnel.llm.decontamination import with_leaks
from adfunnel.llm.inputs import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    read_table,
    resolve_vocabulary_path,
)
from adfunnel.llm.labelled import is_held_out, sample_training_examples
from adfunnel.llm.near_duplicates import MinHash, find_near_duplicate_groups
from adfunnel.llm.personal_data import fit_span_models, with_pii_spans
from adfunnel.llm.personal_kinds import UNAMBIGUOUS_KINDS
from adfunnel.llm.quality import QualityModel, fit_quality_model
from adfunnel.llm.sharding import assign_shards
from adfunnel.llm.token_files import read_token_files, write_token_files
from adfunnel.llm.toxicity import MAX_EXAMPLES, fit_toxicity_model
from adfunnel.sources.scratch import scratch_folder

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the top k other vectors by inner product for each id divisible by query_step."""
    vectors = search.quantize_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    queries = vectors.filter(F.col("id") % query_step == 0)
    return search.search_top_k(queries, vectors, k, skip_own_id=True).withColumnRenamed(
        "id", "vec_id"
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write documents as compressed token files, read them back and checksum the token ids."""
    docs = read_table(spark, data_dir, "documents")
    output_path = out_dir or scratch_folder(spark, "token-files")
    write_token_files(
        docs,
        output_path,
        resolve_vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        end_id,
    )
    return read_token_files(spark, output_path, raw=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, error_percent: int = 10
) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_leaks(docs.select("doc_id", "text"), benchmark, error_percent).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        _array_size("leaks", "n_items"),
        F.col("leaks.item_id").alias("item_ids"),
        F.array_min("leaks.distance").alias("distance"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Fit a toxicity model on a sample of the training split and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples = sample_training_examples(docs, labels, "toxic", max_examples)
    model = fit_toxicity_model(examples, max_examples=max_examples)
    return _predict(docs, model.score(), MIN_TOXICITY)


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE and hash the ids and decoded text."""
    tokenizer = ByteBpe.load(resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir))
    return tokenizer.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        _array_size("token_ids", "n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_quality_model(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(
        sample_training_examples(docs, labels, "quality", max_examples)
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Fit a quality model on a sample of the training split and score every document."""
    model = train_quality_model(spark, data_dir, max_examples)
    return _predict(
        read_table(spark, data_dir, "documents"), model.score(), MIN_QUALITY
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with a count for each rule-based kind."""

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter("spans", lambda span: span["kind"] == kind), f"n_{kind}"
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pii_spans(docs, fit_span_models(docs)).select(
        "doc_id",
        *[count_spans(kind.name) for kind in UNAMBIGUOUS_KINDS],
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["certain"])), 256
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, n_shards: int = 24, seed: int = 0
) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source.

    ``size`` is the record size in bytes, including an 8-byte header. ``law`` is the balancing
    strategy (row count). Changing the shard count reassigns documents independently of their
    current shard, so ``grown_shard`` is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        "source",
    )
    return assign_shards(
        records, n_shards, seed, identity=["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents and mark the first of each group as kept.

    ``percent`` is the minimum Jaccard similarity between sets of five-word shingles.
    """
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(percent)
    )


def _array_size(array: Column | str, name: str) -> Column:
    return F.size(array).cast("long").alias(name)


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


JOBS = (
    quality_scores,
    toxicity_scores,
    near_duplicate_components,
    benchmark_leaks,
    personal_data_spans,
    byte_bpe_digests,
    token_file_digests,
    shard_assignments,
    nearest_embeddings,
)
