"""Pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage consumes the full output of the previous stage and fits only on that input.
Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm import pieces
from smeltery.llm.mixing import resample_documents
from smeltery.llm.near_duplicates import remove_near_duplicates
from smeltery.llm.passages import deduplicate_passages
from smeltery.llm.quality import train_quality_classifier
from smeltery.sources.files import read_dataset
from smeltery.sources.scratch import Steps, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the weak-label classifier, including null and blank texts."""
    return train_quality_classifier(docs).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity)."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document, and drop documents left empty."""
    deduplicated_df = deduplicate_passages(docs)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones; a document sampled twice yields two rows."""
    return resample_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids`` and flag whether the encoding round-trips."""
    encoded_df = pieces.encode(docs, pieces.load_model(spark), with_decoded=True)
    summary_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trips": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return encoded_df.withColumns(summary_columns).drop("text", "decoded")


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``<sf_dir>/documents.parquet`` through all stages, with Parquet between them."""
    docs = read_dataset(spark, sf_dir, "documents")
    *cleaning_stages, mixing_stage, encoding_stage = (stage for _, stage in STAGES)
    with Steps(spark) as steps:
        for stage in cleaning_stages:
            docs = steps.store(stage(spark, docs, sf_dir))
        mixed_df = materialize(mixing_stage(spark, docs, sf_dir))
    return encoding_stage(spark, mixed_df, sf_dir)
