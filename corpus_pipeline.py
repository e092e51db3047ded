"""Build a training corpus: from raw documents to token records, stage by stage.

Each stage takes (spark, docs, data_dir), applies one operator to everything
its predecessor kept, and returns documents; the last returns a description of
the token records.  Results are stored between stages, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.decontamination import find_contamination
from usagelens.llm.jaccard_join import join_similar
from usagelens.llm.language_id import UNKNOWN, predict_language, train_language_model
from usagelens.llm.mixing import mix_documents, repeat_mixed
from usagelens.llm.storage import save
from usagelens.llm.token_records import encode_documents


#: Rows of one file get numbers below this one.
FILE_ROWS = 1 << 40


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number that tells their rows apart, as a doc_id may be null or repeated, and its column.

    The number comes from a row's file and place in it, so every read finds the
    same ones and no copy is stored.  Documents that are not read from files are
    stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = save(docs, "numbered-documents")
    row = "row"
    while row in docs.columns:
        row += "_"
    place = docs.select(*docs.columns, F.col("_metadata.file_path").alias(f"{row}_file"), F.col("_metadata.row_index").alias(row))
    # One row per file of the input.
    files = place.select(f"{row}_file").distinct().orderBy(f"{row}_file").collect()
    numbers = docs.sparkSession.createDataFrame([(f[0], i * FILE_ROWS) for i, f in enumerate(files)], f"{row}_file string, {row}_first long")
    found = place.join(F.broadcast(numbers), f"{row}_file").withColumn(row, F.col(row) + F.col(f"{row}_first"))
    return found.select(*docs.columns, row), row


def identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language at all: without text or without a letter.

    Where no document names its language, the model knows none and rejects nothing else either.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    return docs.where(predict_language(spark, model, docs["text"])["lang_pred"] != UNKNOWN)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: those that share four fifths of their five-word runs.

    First is the smallest doc_id; rows that repeat a document are near duplicates too.
    """
    rows, row = numbered(docs)
    groups = join_similar(rows.select(F.col(row).alias("doc_id"), "text"), width=5, percent=80)
    groups = groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias(row)
    return rows.join(groups.groupBy("component_id").agg(first).select(row), row, "left_semi").select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    rows, row = numbered(docs)
    texts = rows.select(F.col(row).alias("doc_id"), "text")
    found = find_contamination(texts, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where("contaminated")
    return rows.join(found.select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    rows, row = numbered(docs)
    return repeat_mixed(rows, mix_documents(rows, row_id=row), row_id=row).select(docs.columns)


def token_records(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the corpus into binary records; returns one row per record."""
    return encode_documents(docs)


STAGES = [
    ("identify languages", identified_languages),
    ("drop near duplicates", distinct_documents),
    ("drop benchmark text", clean_documents),
    ("mix sources", mixed_documents),
    ("write token records", token_records),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``data_dir/documents.parquet``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), "corpus-stage")
    return docs
