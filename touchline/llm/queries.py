"""The training-data operators applied to the tables of one corpus folder.

Every function takes a session and the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    decontaminate,
    filter_audit,
    language,
    licenses,
    neighbours,
    personal_data,
    pieces,
    quality,
    simhash,
    token_files,
    wrappers,
)
from touchline.sources.tables import table_path, work_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MIN_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(doc_id: Column, divisor: int) -> Column:
    """The fold of a document: the checksum of its id's digits by ``divisor``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_DISTANCE)
    bits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", bits.alias("fingerprint"), "component_id")


def fit_quality(documents: DataFrame, labels: DataFrame) -> quality.FactorisationMachine:
    """The quality model, learnt without the fold that is held out for testing."""
    return quality.fit(documents, labels.where(_remainder(F.col("doc_id"), 5) != 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and whether it passes the threshold."""
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, _table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id",
        (_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        quality.quality_score(docs, model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it that they contain."""
    return decontaminate.contained_items(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )


def encoded(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Documents as piece ids, with whether decoding them gives the text back.

    ``model_file`` is a SentencePiece model; by default the one in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = docs.select("doc_id", pieces.piece_ids(spark, model_file, F.col("text")).alias("coded"))
    ids = F.col("coded.ids")
    return coded.select("doc_id", F.size(ids).cast("long").alias("n_ids"), ids.alias("ids"), "coded.intact")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encoded(_table(spark, folder, "documents"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts per strict kind, a digest, and all spans."""
    found = personal_data.find_spans(_table(spark, folder, "documents"), into="found")
    strict = [kind.name for kind in personal_data.STRICT_KINDS]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in strict]
    base = of_kinds(*strict)
    return found.select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector id."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences mentioned in each document: plain phrases and their places, and all labels."""
    found = _table(spark, folder, "documents").select("doc_id", licenses.detected_licenses(F.col("text")).alias("d"))
    found = found.select("doc_id", "d.*")

    def labels(*lists: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(x)["label"] for x in lists)))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases")["first_word"]).alias("first_word"),
        F.array_max(F.col("phrases")["first_word"]).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "licenses").alias("labels"),
        F.coalesce(F.array_max(F.concat(F.col("phrases")["score"], F.col("licenses")["score"])), F.lit(0.0)).alias("score"),
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt without the fold that is held out for testing."""
    docs = _table(spark, folder, "documents")
    held_out = _remainder(F.col("doc_id"), 4) == 2
    labelled = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(docs, labelled, F.col("text")).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = wrappers.extract_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def token_checksums(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Each document's place, length and checksum, read back from token files of the corpus.

    ``tokenizer_file`` is by default the one in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    root = work_root(spark, "tokens")
    files, index = table_path(root, "files"), table_path(root, "index")
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_file, files, end_id=2)
    token_files.read_token_files(spark, files).select(
        "doc_id",
        "part",
        "place",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    ).write.parquet(index)
    found = token_files.with_starts(spark.read.parquet(index))
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from the documents of each language, in every order."""
    root = work_root(spark, "filters")
    masks = filter_audit.failure_masks(_table(spark, folder, "documents"), "lang", table_path(root, "seen"))
    return filter_audit.filter_orders(masks, _table(spark, folder, "labels"))
