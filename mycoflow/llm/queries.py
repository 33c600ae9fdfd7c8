"""Named jobs over the corpus tables, one per operator, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mycoflow.llm import (bpe, decontamination, jaccard_join, language_id, neighbours, quality_net, repetition, secret_scan,
                          token_counts, url_filter, whitening)
from mycoflow.session import cut_lineage


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's component of near copies: five-word shingles, similarity of 0.8 or more."""
    return jaccard_join.jaccard_components(_table(spark, data_dir, "documents"))


def encoded_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _fold(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them (``held_out``: the rest)."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train(docs.where(_fold(4) != 2))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document under a unigram vocabulary."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether the quality rules keep it."""
    return repetition.repetition_rules(_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels (``held_out``: the rest)."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    net = quality_net.train(docs, labels.where(_fold(5) != 0))
    return quality_net.score_texts(docs.select("doc_id", "text"), net).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of those that stand alone, and all spans."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    alone = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.STRONG))
    return found.select("doc_id", *map(count, secret_scan.STRONG), F.sha2(_joined(alone), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that belong to passages of the benchmark, and from which items."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


#: The url rules of the corpus: verdict, host with its subdomains, start of the path.
URL_RULES = [
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    The number in a page's path is the document made from it, so the document's quality label is
    the page's outcome.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    number = F.expr(r"try_cast(regexp_extract(url, '://[^/?#]*/[^/?#]*/([0-9]+)', 1) as bigint)")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    outcomes = pages.withColumn("doc_id", number).join(labels, "doc_id").select("url", "good")
    return url_filter.judge_pages(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "reputation")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding, one row each.

    Entries are whole 64ths; repeated vectors count once for the covariance. ``deviation`` is the
    vector's squared distance from the mean times the squared number of vectors, exactly (null if
    that is no long).
    """
    entries = F.transform("embedding", lambda v: (F.floor(v.cast("double") * 64) + 1_000_000).cast("long"))
    rows = whitening.clean_vectors(_table(spark, data_dir, "embeddings")).select("vec_id", entries.alias("x"))
    distinct = cut_lineage(rows.select("x").distinct())
    model = whitening.fit_whitening(distinct, "x")
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    n = model.count
    sums = F.lit([int(s) + n * int(o) for s, o in zip(model.sums, model.origin)])
    squares = F.transform(F.zip_with("x", sums, lambda x, s: (x * n - s).cast("decimal(19,0)")), lambda d: d * d)
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b).cast("decimal(38,0)"))
    ratio = F.lit([float(e / model.trace) if model.trace else 0.0 for e in model.eigenvalues[:16]])
    return (whitening.transform(rows.withColumn("deviation", deviation.try_cast("long")), model, "x", 16)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("j", "whitened"))
            .select("vec_id", (F.col("j") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(ratio, F.col("j")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one (by id), with their distance."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
