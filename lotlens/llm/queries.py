"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.approximation_files import build_approximation_file, search_top_k
from lotlens.llm.frames import read_table
from lotlens.llm.host_rules import apply_host_verdicts, check_rules, score_hosts
from lotlens.llm.jaccard_join import cluster_near_duplicates
from lotlens.llm.mixing import document_random_key, plan_mix, apply_mix_plan
from lotlens.llm.packing import pack_documents
from lotlens.llm.pii import find_personal_data, fit_span_classifier
from lotlens.llm.pii_spans import BASE_KINDS
from lotlens.llm.rule_ensemble import fit_rule_ensemble, score_quality
from lotlens.llm.sharding import assign_shards
from lotlens.llm.tokens import token_count
from lotlens.llm.vantage_trees import build_index, nearest_neighbours
from lotlens.workspace import stage

# Storage size of a record, excluding its text.
_RECORD_OVERHEAD_BYTES = 16


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum that readers can verify."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(records, n_shards).selectExpr(
        *records.columns, "'key' AS law", "shard", "slot", "grown_shard"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a temperature-sampled source mix with as many tokens as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    n_tokens = token_count(spark).alias("n_tokens")
    random_key = document_random_key().alias("draw")
    token_counts_df = stage(docs.select("doc_id", "source", n_tokens, random_key))
    return apply_mix_plan(
        token_counts_df,
        F.col("draw"),
        plan_mix(token_counts_df, F.col("n_tokens"), F.col("draw")),
    ).drop("draw")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a rule ensemble trained on the labels outside the holdout set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_rule_ensemble(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 matches by integer inner product for every embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_top_k(
        build_approximation_file(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the smallest id in its cluster of exact and near duplicates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cluster_near_duplicates(docs).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens, and return each piece with a checksum of its token ids."""
    piece_exprs = ("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens")
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.selectExpr(
        *piece_exprs, "sequence_id", "offset", "tier", "step", "step_group"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a SHA-256 digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.array_size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the quality rules and apply host-level verdicts, using ``source`` as the host."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    checked_df = stage(
        check_rules(docs).select("doc_id", "source", *count_cols, "failed_rules")
    )
    return apply_host_verdicts(checked_df, score_hosts(checked_df)).selectExpr(
        "doc_id",
        *count_cols,
        "arrays_overlap(failed_rules, array('too_short', 'repeated_phrases')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_failure_rate",
        "host_rejected",
    )
