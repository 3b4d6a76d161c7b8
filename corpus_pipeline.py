"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The three filter stages pass all columns through
unchanged, regardless of their names, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from starmill.llm.decontamination import drop_contaminated
from starmill.llm.language import drop_unidentified, train_language_model
from starmill.llm.near_duplicates import drop_near_duplicates
from starmill.llm.packing import pack_documents
from starmill.llm.queries import END_ID, default_tokenizer_file
from starmill.llm.tables import read_table
from starmill.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop those it cannot confidently identify.

    Null texts and texts without letters are dropped. Unlabelled documents can still pass, but if no
    document has a label, the model has no languages and all documents are dropped.
    """
    return drop_unidentified(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold 0.8 over five-word shingles).

    Duplicate rows are kept once. Documents with no words or no id never count as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed document chunks with their token ids and positions. Null or empty text yields only `END_ID`."""
    return pack_documents(docs, default_tokenizer_file(), END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
