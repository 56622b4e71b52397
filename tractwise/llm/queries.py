"""Report queries that run each corpus operator over the full tables in a data directory.

Reports contain digests instead of texts and ids, so that two runs are cheap to compare. Call the operators directly
for their full output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tractwise.llm.chat_format import format_conversations, compute_transcript_digests
from tractwise.llm.decontamination import find_contamination
from tractwise.llm.frames import broadcast_if_small, text_or_empty
from tractwise.llm.html_extraction import extract_main_text
from tractwise.llm.licence_scan import scan_licences
from tractwise.llm.lm_scoring import score_documents
from tractwise.llm.near_dedup import group_near_duplicates
from tractwise.llm.packing import pack_pieces
from tractwise.llm.quality_classifier import fit_quality_model, grade_documents
from tractwise.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tractwise.llm.substring_dedup import remove_repeats
from tractwise.llm.tables import BEST_GRADE, read_ratings, read_table
from tractwise.llm.tokens import token_pieces

SEQUENCE_TOKENS, END_ID = 1024, 2
_MAX_BROADCAST_IDS = 2_000_000


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items it matches."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    pieces = token_pieces(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.select(
        "page_id", "url", "text", n_chars, "n_repeated_blocks", "n_marked_blocks"
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is at least 50% likely to be high quality and non-toxic."""
    docs = read_table(spark, data_dir, "documents")
    graded = grade_documents(
        docs, fit_quality_model(docs, read_ratings(spark, data_dir)), BEST_GRADE
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 200-byte substrings that occur more than once in the corpus."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context tree and word count models, holding out one seventh from training."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", held_out.eqNullSafe(True).alias("held_out"))
    return score_documents(docs, ~col("held_out")).drop("text")


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality filter results, using top-graded documents as the trusted set."""
    docs = read_table(spark, data_dir, "documents")
    trusted_ids = (
        read_ratings(spark, data_dir).where(col("grade") == BEST_GRADE).select("doc_id")
    )
    trusted_docs = docs.join(
        broadcast_if_small(trusted_ids, _MAX_BROADCAST_IDS), "doc_id", "left_semi"
    )
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = apply_quality_rules(docs, fit_log_ratios(trusted_docs, docs))
    return results.select("doc_id", *stat_columns, "base_failed", "kept", "log_ratio")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates by linking documents whose five-word shingle sets are at least 85% similar."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), min_percent=85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each conversation's turns and loss text, parsed back from its formatted transcript."""
    return round_trip_digests(read_table(spark, data_dir, "conversations"))


def round_trip_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and compute their transcript digests.

    The digests need each conversation in one stream, so splitting it into sections first would only add a shuffle.
    """
    return compute_transcript_digests(
        format_conversations(turns, section_turns=None), in_order=True
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document and its closest licence match."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "licence", "dice", array_join("licences", ",").alias("licences")
    )
