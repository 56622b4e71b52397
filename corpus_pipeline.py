"""Pipeline that cleans raw documents and packs them into training sequences using ``tractwise.llm`` operators.

Each stage takes the Spark session, the output of the previous stage, and the data directory. Every stage except the
last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, to_json, when

from tractwise.functions.evaluation import evaluate_all_once
from tractwise.llm.decontamination import find_contamination
from tractwise.llm.frames import materialize, working_tables
from tractwise.llm.near_dedup import group_near_duplicates
from tractwise.llm.packing import pack_pieces
from tractwise.llm.quality_classifier import fit_quality_model, grade_documents
from tractwise.llm.queries import END_ID, SEQUENCE_TOKENS
from tractwise.llm.substring_dedup import remove_repeats
from tractwise.llm.tables import BEST_GRADE, read_ratings, read_table
from tractwise.llm.tokens import token_pieces
from tractwise.operators.ranking import first_per_group


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk, abusive, null and wordless texts. Without labels, only null and wordless texts are dropped."""
    model = fit_quality_model(docs, read_ratings(spark, sf_dir))
    return (
        grade_documents(_pack_metadata(docs), model, BEST_GRADE)
        .where("kept")
        .select(_unpack_metadata(docs))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at an 80% similarity threshold, keeping exactly one row with the lowest ``doc_id`` per group.

    Null and wordless texts never match other documents, so only their duplicate rows are removed.
    """
    deduped_df = group_near_duplicates(_pack_metadata(docs), min_percent=80).where(
        "kept"
    )
    # Ties only occur with duplicate IDs. Checking for them is much cheaper than shuffling all the text again.
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        deduped_df = first_per_group(
            deduped_df, ["group_key"], ["text", to_json("rest")]
        )
    return deduped_df.select(_unpack_metadata(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings, update ``n_chars``, and drop documents that become empty.

    Rows with nothing to remove, including null and empty texts, pass through unchanged.
    """
    is_modified = col("touched")
    result_cols = evaluate_all_once((size("removed") > 0).alias("touched"), "kept_text")
    deduped_df = remove_repeats(_pack_metadata(docs)).select(
        "text", "rest", result_cols
    )
    overrides = {"text": when(is_modified, col("kept_text")).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        overrides["n_chars"] = when(is_modified, length("kept_text")).otherwise(
            col("rest.n_chars")
        )
    return deduped_df.where(~is_modified | (col("kept_text") != "")).select(
        _unpack_metadata(docs, **overrides)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~col("contaminated")).select(_unpack_metadata(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a 1,024-token sequence.

    Null and empty texts yield only the end token. ``packing.assemble_sequences`` concatenates each sequence's pieces.
    """
    pieces_df = token_pieces(docs, SEQUENCE_TOKENS, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )
    packed_df = pack_pieces(pieces_df, SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet in the shared directory."""
    *cleaning_stages, packing_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with working_tables() as checkpoint:
        for stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir))


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so that operator output columns cannot overwrite them."""
    metadata_cols = (
        col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    )
    return docs.select("doc_id", "text", struct(*metadata_cols).alias("rest"))


def _unpack_metadata(docs: DataFrame, **overrides) -> list:
    col_exprs = {"text": col("text"), **overrides}
    return [col_exprs.get(name, col("rest")[name]).alias(name) for name in docs.columns]
