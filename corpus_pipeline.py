"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is written to Parquet and read back by the next, so losing an executor only requires
recomputing tasks of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.frames import read_table, write_order_index
from lotlens.llm.jaccard_join import drop_near_duplicates
from lotlens.llm.mixing import document_random_key, plan_mix, apply_mix_plan
from lotlens.llm.packing import pack_documents
from lotlens.llm.pii import fit_span_classifier, mask_personal_data
from lotlens.llm.queries import is_held_out
from lotlens.llm.rule_ensemble import fit_rule_ensemble, score_quality
from lotlens.llm.tokens import token_count
from lotlens.workspace import new_temp_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the rule ensemble. If there are no labels, keep all documents.

    Null text is treated as empty, and long text is scored without truncation. Identical texts and duplicate
    rows get the same prediction, and a score equal to the threshold passes. Extra columns are dropped.
    Empty input returns an empty result.
    """
    model = fit_rule_ensemble(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return score_quality(docs, model).filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping the lowest id (nulls last).

    Ties are broken by row hash. Rows with null or empty text are all kept, and long text is compared without
    truncation. Extra columns are dropped. Empty input returns an empty result.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in texts of any length and update ``n_chars`` for the texts that change.

    All other rows pass through unchanged, including nulls, empty text and duplicates. Overlapping spans are
    merged into one placeholder. Extra columns are dropped. Empty input returns an empty result.
    """
    masked = mask_personal_data(docs, fit_span_classifier(docs))
    return masked.withColumn(
        "n_chars", F.expr("if(masked, length(text), n_chars)")
    ).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources, treating null as its own source, and order the documents for training.

    A document sampled twice appears twice with the same id. Null and empty texts have zero tokens, long
    texts are counted in full, and sources with no tokens are dropped. Duplicate rows are sampled equally
    often, and position ties are broken by hash. Extra columns are dropped. Empty input returns an empty result.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixed = apply_mix_plan(
        docs,
        document_random_key(),
        plan_mix(docs, token_count(spark), document_random_key()),
    )
    # Use the input partition id as the final tiebreaker so that even duplicate rows are spread across tasks.
    mixed = mixed.withColumn("origin", F.spark_partition_id())
    return mixed.orderBy("position", document_random_key(), "origin").select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into sequence segments, with steps following the write order of ``docs``.

    Null or empty text becomes a single end token, and long text spans multiple sequences. Duplicate rows and
    rows with a null id are packed like any other, and length ties are broken by write order. Extra columns
    are ignored. Empty input returns no segments.
    """
    return pack_documents(docs, place=write_order_index(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("personal_data", mask_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, writing one table per stage to a fresh ``output_dir``."""
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
