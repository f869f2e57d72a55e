"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``; the last returns the packed pieces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.byte_bpe import read_vocabulary
from supplyscope.llm.language_id import documents_in_known_language
from supplyscope.llm.packing import VOCABULARY, packed_documents
from supplyscope.llm.quality_rules import good_documents
from supplyscope.llm.repeats import remove_repeats
from supplyscope.llm.simhash import one_per_group
from supplyscope.session import fresh_folder


#: Rows that a Python worker gets at once: documents are long, and the default of 10,000 takes much memory on both sides.
BATCH_ROWS = 1000


def short_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to ``BATCH_ROWS``, unless it is lower already."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear."""
    short_batches(spark)
    return documents_in_known_language(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that rules learned from the stored labels let pass."""
    return good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each SimHash group."""
    short_batches(spark)
    return one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    short_batches(spark)
    cut = remove_repeats(docs).withColumn("text", F.col("kept_text")).withColumn("n_chars", F.length("text").cast("bigint"))
    return cut.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    short_batches(spark)
    return packed_documents(docs, read_vocabulary(VOCABULARY).decode())


STAGES = [
    ("language identification", identify_language),
    ("quality rules", apply_quality_rules),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
