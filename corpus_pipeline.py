"""From raw documents to packed training sequences.

Each stage takes the session, what the stage before kept, and the folder with
the tables. All but the last return documents with the columns they came with.
Rows are told apart by ``doc_id``; a row without one cannot be rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homescope.llm.jobs import PACKING_TOKENIZER, tokenizer_path
from homescope.llm.packing import pack_documents
from homescope.llm.similar_documents import similar_groups
from homescope.llm.site_quality import score_quality
from homescope.llm.toxicity import score_toxicity
from homescope.session import Scratch, materialize, temporary_tables
from homescope.tables import table_path


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "labels"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids. These are stored first, so that Spark knows their size and need not shuffle texts for a few ids."""
    return docs.join(materialize(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    return _without(docs, score_toxicity(docs, _labels(spark, folder)).filter("predicted = 1"))


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality, by their own signs and their site's record."""
    return _without(docs, score_quality(docs, _labels(spark, folder)).filter("not keep"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, once."""
    kept = _without(docs, similar_groups(docs).filter("doc_id != component_id"))
    repeated = materialize(docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    one_each = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return _without(kept, repeated).unionByName(one_each)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' ids and their places in training sequences."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next reads it, and deleted after that."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    before = None
    for name, stage in STAGES:
        result = Scratch(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            docs = result.store(stage(spark, docs, folder))
        if before:
            before.remove()
        before = result
    return docs
