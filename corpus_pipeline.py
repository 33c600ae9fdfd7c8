"""Turn raw documents into token ids for training, in stages that each write a table.

    from corpus_pipeline import run
    run(spark, "/data/tables").show()

Every stage takes what the one before it kept. All but the last return the columns of
``documents`` (doc_id, text, lang, source, n_chars) and any others that the table has, whatever
their names. An empty table gives an empty one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mycoflow.llm import bpe, decontamination, jaccard_join, language_id, secret_scan
from mycoflow.llm.secret_scan import free_name
from mycoflow.session import cut_lineage, fresh_path, lineage_scope

log = logging.getLogger(__name__)

#: A text in which no language is surer than this (0 to 1) is not kept.
LEAST_LANGUAGE_SCORE = 0.3


def detect_language(spark: SparkSession, docs: DataFrame, data_dir: str, least_score: float = LEAST_LANGUAGE_SCORE) -> DataFrame:
    """Set ``lang`` to the language of the text; documents without a clear one go.

    The model learns from the languages that the documents come with. Null and empty texts and
    those without a letter go; repeated rows stay repeated; of equally likely languages the first in
    alphabetical order counts.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]  # other columns may be named like a result
    plain = docs.toDF(*("text" if c == "text" else n for c, n in zip(docs.columns, names)))
    found = language_id.identify(plain, language_id.train(docs))
    clear = found.where((F.col("lang_pred") != "und") & (F.col("lang_score") >= least_score))
    return clear.select(*(F.col("lang_pred" if c == "lang" else "text" if c == "text" else n).alias(c) for c, n in zip(docs.columns, names)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents without an id are in no group and stay, as do empty texts. Of rows that share an id
    the one with the smallest text stays.
    """
    groups = cut_lineage(jaccard_join.jaccard_components(docs).where("doc_id is not null").select("doc_id", "component_id"))
    kept = docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    repeated = cut_lineage(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    place = free_name(docs, "place")
    once = (kept.join(repeated, "doc_id", "left_semi").withColumn(place, F.row_number().over(Window.partitionBy("doc_id").orderBy("text")))
            .where(F.col(place) == 1).select(*docs.columns))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table.

    Null and empty texts hold none and stay. Repeated rows stay or go together.
    """
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    key, owner = free_name(docs, "leaked_row"), free_name(docs, "leaked_id")
    leaked = (decontamination.find_contamination(docs, items).where("n_hit > 0")
              .select(F.col("row").alias(key), F.col("doc_id").alias(owner)).distinct())
    return docs.join(leaked, (F.xxhash64("doc_id", "text") == F.col(key)) & F.col("doc_id").eqNullSafe(F.col(owner)), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside the texts, and count the characters again.

    All rows stay. A null text stays null and keeps its ``n_chars``.
    """
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.coalesce(length, "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to.

    All rows stay; a null or empty text has no ids. Old columns named ``ids`` or ``decoded`` are replaced.
    """
    return bpe.encode_texts(docs)


STAGES = [
    ("language", detect_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each writes its result under the work folder.

    How many documents each stage kept goes to the log.
    """
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name)
        with lineage_scope(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        kept = spark.read.parquet(path)
        log.info("%s kept %d of %d documents", name, kept.count(), docs.count())
        docs = kept
    return docs
