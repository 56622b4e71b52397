"""Licence notice detection using the Dice coefficient of word bigrams, with DataFrame functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

from tractwise.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    broadcast_if_small,
    document_key,
    materialize,
    select_keyed_texts,
    join_lookup,
    text_or_empty,
)
from tractwise.llm.licence_templates import TEMPLATES
from tractwise.sources.inputs import create_literal_df

_WORD = r"\p{javaLetterOrDigit}+"
# A line without words, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_BREAK = r"\n[^\p{javaLetterOrDigit}\n]*\n"
_SENTENCE_BREAK = r"[.!?] +|\n"


def scan_licences(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_percent: int = 80,
    broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Match each full text, and its paragraphs, lines and sentences, against ``(licence, text)`` templates.

    Both sides are normalized to sets of lower-case word bigrams, without punctuation. A passage matches its closest
    template if their Dice coefficient is at least ``min_percent``. Adds the sorted ``licences`` of all matches, and the
    best match's ``licence`` and ``dice``. Ties are broken by longest template, then by licence name. The template index
    is broadcast if it has at most ``broadcast_rows`` bigrams and shuffle-joined otherwise, with the same result.

    If nothing matches, as for a null or one-word text, ``licences`` is empty and the other two columns are null.
    Templates with a null field or no bigrams are ignored, and duplicate templates count once. Otherwise the conventions
    of ``tractwise.llm`` apply.
    """
    if templates is None:
        templates = create_literal_df(
            docs.sparkSession, TEMPLATES, "licence string, text string"
        )
    template_index = broadcast_if_small(
        materialize(_build_template_index(templates, min_percent)), broadcast_rows
    )
    texts = select_keyed_texts(docs)
    texts = texts.join(
        broadcast_if_small(
            materialize(_find_candidate_texts(texts, template_index)), broadcast_rows
        ),
        "text_hash",
        "left_semi",
    )

    passages = texts.select(
        *DOCUMENT_KEY_COLUMNS,
        posexplode_outer(_split_passages(col("text"))).alias("passage", "text"),
    )
    bigrams = _with_bigrams(passages).select(
        *DOCUMENT_KEY_COLUMNS,
        "passage",
        size("bigrams").alias("size"),
        _explode_bigrams(),
    )
    # The overlap cannot exceed the smaller set, so a size filter prunes most templates before the aggregation.
    total_size = col("size").cast("long") + col("template_size")
    candidates = bigrams.join(template_index, "bigram").where(
        least("size", "template_size") >= min_percent * total_size / 200
    )
    grouped_pairs = candidates.groupBy(
        *DOCUMENT_KEY_COLUMNS, "passage", "size", "template", "template_size", "licence"
    )
    overlaps = grouped_pairs.agg(count_distinct("bigram").alias("count"))
    matches = overlaps.where(200 * col("count") >= min_percent * total_size).withColumn(
        "dice", 2 * col("count") / total_size
    )

    sort_key = struct(-col("dice"), -col("template_size"), "licence", "dice")
    best_matches = matches.groupBy(*DOCUMENT_KEY_COLUMNS, "passage").agg(
        F.min(sort_key).alias("match")
    )
    doc_licences = best_matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_set("match.licence")).alias("licences"),
        *(F.min("match")[name].alias(name) for name in ("licence", "dice")),
    )
    return join_lookup(docs, doc_licences, document_key(), "left").withColumn(
        "licences", coalesce("licences", array())
    )


def _build_template_index(templates: DataFrame, min_percent: int) -> DataFrame:
    """Build an inverted index with one row per template and bigram.

    ``telling`` flags the bigrams used for prefix filtering. A match can miss only a bounded number of a template's
    bigrams, so it must contain at least one from the prefix.
    """
    texts = templates.select("licence", text_or_empty().alias("text")).where(
        col("licence").isNotNull()
    )
    bigram_sets = (
        _with_bigrams(texts)
        .select("licence", sort_array("bigrams", asc=False).alias("bigrams"))
        .distinct()
    )
    keyed_sets = bigram_sets.withColumns(
        {"template": xxhash64("bigrams"), "template_size": size("bigrams")}
    )
    ranked = keyed_sets.select(
        "licence",
        "template",
        "template_size",
        posexplode("bigrams").alias("rank", "bigram"),
    )
    in_prefix = (200 - min_percent) * col("rank") <= (200 - 2 * min_percent) * col(
        "template_size"
    )
    return ranked.withColumn("telling", in_prefix).drop("rank")


def _find_candidate_texts(texts: DataFrame, template_index: DataFrame) -> DataFrame:
    """Return the hashes of texts that contain a prefix bigram. No passage of any other text can match."""
    word_positions = _with_words(texts).select(
        "text_hash", "words", posexplode_outer("words").alias("position", "word")
    )
    bigram = _hash_bigram(
        col("word"), coalesce(get("words", col("position") + 1), lit(""))
    )
    prefix_matches = word_positions.withColumn("bigram", bigram).join(
        template_index.where("telling"), "bigram", "left_semi"
    )
    return prefix_matches.select("text_hash").distinct()


def _split_passages(text: Column) -> Column:
    delimiters = (_PARAGRAPH_BREAK, "\n", _SENTENCE_BREAK)
    return array_distinct(
        concat(array(text), *(split(text, pattern) for pattern in delimiters))
    )


def _with_words(texts: DataFrame) -> DataFrame:
    normalized_text = replace(lower("text"), lit("licenc"), lit("licens"))
    return texts.withColumn(
        "words", regexp_extract_all(normalized_text, lit(_WORD), 0)
    ).drop("text")


def _with_bigrams(texts: DataFrame) -> DataFrame:
    n_bigrams = greatest(size("words") - 1, lit(0))
    bigram_hashes = zip_with(
        F.slice("words", 1, n_bigrams), F.slice("words", 2, n_bigrams), _hash_bigram
    )
    return (
        _with_words(texts)
        .withColumn("bigrams", array_distinct(bigram_hashes))
        .drop("words")
    )


def _hash_bigram(first: Column, second: Column) -> Column:
    """Hash a bigram with its byte length in the high bits, so that the largest hashes tend to be the rarest bigrams."""
    length = least(octet_length(first) + octet_length(second), lit(31)).cast("long")
    return shiftleft(length, 58).bitwiseOR(
        shiftrightunsigned(xxhash64(first, second), 6)
    )


def _explode_bigrams() -> Column:
    # A plain ``explode`` makes the optimizer add a filter that evaluates the array two more times.
    return explode_outer("bigrams").alias("bigram")
