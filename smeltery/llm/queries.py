"""Named queries that apply each corpus operator, with its production settings, to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm import pieces
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.mixing import mix_sources
from smeltery.llm.near_duplicates import find_near_duplicate_groups
from smeltery.llm.passages import cut_repeated_passages
from smeltery.llm.quality import train_quality_classifier
from smeltery.llm.repetition import apply_repetition_rules
from smeltery.llm.search import top_k_inner_products
from smeltery.llm.sharding import assign_shards
from smeltery.llm.suffix_tree import train_suffix_tree
from smeltery.sources.files import read_dataset
from smeltery.sources.scratch import materialize

NUM_SHARDS = 8
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture that upweights small sources."""
    return mix_sources(_read_documents(spark, data_dir, "source")).drop("text")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a model trained on 6/7 of the documents."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    tree = train_suffix_tree(docs.where(~is_held_out))
    return tree.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised classifier trained on this corpus."""
    docs = _read_documents(spark, data_dir)
    return train_quality_classifier(docs).classify(docs).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return removal stats and a hash of the rest."""
    return cut_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        _sha256(F.col("kept")).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and the locations of their notices."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "notices"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, colocating identical texts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    metadata = materialize(
        _read_documents(spark, data_dir, "source", "lang").select(
            "doc_id",
            "source",
            "lang",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    dimensions = ["source", "lang", "size"]
    sharded = assign_shards(
        metadata, F.col("size"), dimensions, NUM_SHARDS, group=F.col("text_hash")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents that share 80% of their word bigrams."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir), shingle_words=2)


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's repetition metrics and whether it passes the repetition rules."""
    return apply_repetition_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "coverage.*",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product matches among all embeddings for every 50th embedding."""
    vectors = read_dataset(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return top_k_inner_products(queries, vectors, NUM_NEIGHBOURS)


NEAREST_EMBEDDINGS_SQL = f"""
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               list_inner_product(q.weights, c.weights)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % {QUERY_STRIDE} = 0)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= {NUM_NEIGHBOURS}"""


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's SentencePiece token count and hashes of its ids and decoded text."""
    model = pieces.load_model(spark)
    return pieces.encode(
        _read_documents(spark, data_dir), model, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def _read_documents(
    spark: SparkSession, data_dir: str, *metadata_cols: str
) -> DataFrame:
    return read_dataset(spark, data_dir, "documents").select(
        "doc_id", "text", *metadata_cols
    )


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)
