"""Queries that run the corpus operators with production settings on a directory of corpus tables.

When an operator's output is as large as the corpus, the query returns checksums instead.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from starmill.llm.decontamination import benchmark_overlap
from starmill.llm.embedding_duplicates import embedding_duplicate_groups
from starmill.llm.language import identify_language, train_language_model
from starmill.llm.main_text import extract_main_text
from starmill.llm.minhash import SimilarityConfig
from starmill.llm.near_duplicates import near_duplicate_groups
from starmill.llm.packing import pack_documents
from starmill.llm.sharding import interleave_shards
from starmill.llm.tables import read_table
from starmill.llm.warc_reader import read_warc
from starmill.llm.warc_writer import PAGE_ID_FIELD, base32, write_warc
from starmill.sources.scratch import materialize, new_scratch_path

END_ID = 1


def default_tokenizer_file() -> str:
    """Return the path to the byte-level BPE tokenizer file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, source_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into sequences of 512, 1,024 and 2,048 tokens and return each chunk's position."""
    chunks = pack_documents(
        read_table(spark, source_dir, "documents"), default_tokenizer_file(), END_ID
    )
    position_cols = ("sequence_id", "offset", "context_size", "step_id")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        *position_cols,
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    overlap = benchmark_overlap(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to positions in eight shards with equal row counts, each preserving the corpus's source mix."""
    return interleave_shards(read_table(spark, source_dir, "documents"), 8).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard index of at least 0.8 over word bigrams."""
    return near_duplicate_groups(
        read_table(spark, source_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents `held_out` from model training."""
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    documents = read_table(spark, source_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(documents.filter("NOT held_out"))
    predictions = documents.select(
        "doc_id", "held_out", identify_language(col("text"), model).alias("language")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.spans",
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and summarize each page's record and resolved payload."""
    archive_dir = new_scratch_path(spark)
    write_warc(read_table(spark, source_dir, "pages"), archive_dir, datetime.now(UTC))
    records = materialize(
        read_warc(spark, archive_dir).selectExpr(
            f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha1(payload) AS sha1",
            "fields['warc-type'] AS record_type",
            "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS stored_in",
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "stored_in", "page_id AS refers_to", "payload_bytes", "sha1"
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "stored_in"
    )
    originals = materialize(
        originals.join(revisits.select("stored_in").distinct(), "stored_in").distinct()
    )
    return responses.unionByName(
        revisits.join(originals, "stored_in", "left"), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        base32(col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95."""
    return embedding_duplicate_groups(read_table(spark, source_dir, "embeddings"))
