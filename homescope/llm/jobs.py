"""The jobs of this package over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.bit_plane_clusters import cluster_vectors, with_inertia
from homescope.llm.nearest_by_cells import largest_products
from homescope.llm.nearest_by_tiles import nearest_neighbours
from homescope.llm.packing import pack_documents
from homescope.llm.piece_tokens import encode_documents
from homescope.llm.sharding import assign_shards
from homescope.llm.similar_documents import similar_groups
from homescope.llm.site_quality import score_quality
from homescope.llm.text_probability import score_texts
from homescope.llm.toxicity import score_toxicity
from homescope.llm.url_filter import judge_urls
from homescope.llm.vector_codes import compress_vectors, with_label_error
from homescope.tables import table_path

# Host, beginning of the path, decision.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page, by rule or by its aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, decision string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences, with a checksum of its ids."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path(PACKING_TOKENIZER)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document in a SentencePiece vocabulary, and whether decoding gives the text back."""
    return encode_documents(_table(spark, folder, "documents"), tokenizer_path(PIECE_MODEL))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(_table(spark, folder, "documents"))


def products_of_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector."""
    return largest_products(_table(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document; shards have nearly equal bytes."""
    return assign_shards(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def neighbours_of_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether to keep it."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of every vector, what it loses, and a checksum of the codebooks."""
    codes, codebooks = compress_vectors(_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_label_error(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, its distance from the centroid, and the sums of these distances."""
    return with_inertia(*cluster_vectors(_table(spark, folder, "embeddings")))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(_table(spark, folder, "documents"), held_out)
