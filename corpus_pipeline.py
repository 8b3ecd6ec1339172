"""Prepare a document corpus for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the corpus tables. ``run`` writes every stage's result to the
session's shared folder and reads it back, so a lost executor costs at most the
current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontaminate, personal_data, quality, queries, simhash
from touchline.sources.tables import remove_table, table_path, work_root


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows with a ``row_number`` each, since ids can be shared or missing.

    They are written, so that the numbers stay the same however often they are read.
    """
    path = table_path(work_root(spark, "corpus"), "numbered")
    docs.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; empty texts are scored too."""
    model = queries.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(docs, model, F.col("text")) >= queries.MIN_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the first with the smallest id.

    Rows count one by one, also if they share an id or have none; rows without an
    id come last in their group.
    """
    numbered = _numbered(spark, docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number")
    rows = numbered.select(order.alias("row"), "text")
    groups = simhash.near_duplicates(rows, queries.SHINGLE_WORDS, queries.MAX_DISTANCE, id_col="row")
    spare = groups.where("doc_id.row_number <> component_id.row_number").select("doc_id.row_number")
    return numbered.join(spare, "row_number", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows whose text contains a benchmark item, whatever id they have."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.without_items(_numbered(spark, docs), items, id_col="row_number").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as piece ids, each checked by decoding it."""
    return queries.encoded(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", redact_personal_data),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    root = work_root(spark, "corpus")
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES):
        path = table_path(root, f"stage_{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_table(spark, before)
        before = path
    return docs
