"""Detect benchmark contamination with a prefix-filtered set join, using only built-in DataFrame functions.

Each window of a benchmark item is a set of shingles with offsets. A document that contains the window contains all of
its shingles, so the one that is rarest in the corpus is a sufficient prefix filter (Chaudhuri et al. 2006). That
shingle's offset gives the candidate start position, where the match is verified by comparing the words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tractwise.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    broadcast_if_small,
    document_key,
    materialize,
    select_keyed_texts,
    join_lookup,
    text_or_empty,
    working_tables,
)

# Non-alphanumeric ASCII characters. Listing them individually lets Java's regex engine use a lookup table, which is
# several times faster than ranges.
_SEPARATORS = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    broadcast_rows: int = 5_000_000,
) -> DataFrame:
    """Flag the words in each document that match a window of any ``(item_id, text)`` benchmark item.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Tokenization
    lowercases A-Z and splits on non-alphanumeric ASCII characters. Adds ``n_words``, ``hit_words`` (zero-based
    positions of the matched words), sorted ``item_ids`` and ``contaminated``. Shingle hashes are broadcast if there are
    at most ``broadcast_rows``, and shuffle-joined otherwise. Neither the join strategy nor ties in shingle frequency
    affect the result.

    Documents and items whose text is null or has no words match nothing. Duplicate items count once. An item with a
    null id flags words but is omitted from ``item_ids``. Otherwise the conventions of ``tractwise.llm`` apply.
    """
    tokenized = select_keyed_texts(docs).select(
        *DOCUMENT_KEY_COLUMNS, _words(col("text")).alias("words")
    )
    with working_tables() as store:
        windows = store(_build_item_windows(items, window_words))
        item_shingles = store(
            _build_window_shingles(windows.select("window").distinct(), shingle_words)
        )
        widths = [
            row.width for row in item_shingles.select("width").distinct().collect()
        ] or [shingle_words]
        doc_shingles = _build_document_shingles(tokenized, widths, window_words)

        item_hashes = broadcast_if_small(
            item_shingles.select("shingle").distinct(), broadcast_rows
        )
        frequencies = (
            doc_shingles.join(item_hashes, "shingle", "left_semi")
            .groupBy("shingle")
            .count()
        )
        rarest = F.min(struct(zeroifnull("count"), "shingle", "offset")).alias("rarest")
        prefixes = (
            join_lookup(item_shingles, frequencies, ["shingle"], "left")
            .groupBy("window")
            .agg(rarest)
        )
        prefixes = store(
            prefixes.select(
                "window", col("rarest.shingle").alias("prefix"), "rarest.offset"
            )
        )

        matches = store(_find_window_matches(doc_shingles, prefixes, broadcast_rows))
        hits = _aggregate_by_document(matches.where(col("window").isNotNull()), windows)
        doc_stats = materialize(
            join_lookup(
                matches.select(*DOCUMENT_KEY_COLUMNS, "n_words").distinct(),
                hits,
                DOCUMENT_KEY_COLUMNS,
                "left",
            )
        )

    annotated = join_lookup(docs, doc_stats, document_key(), "left")
    array_columns = {
        name: coalesce(name, array()) for name in ("hit_words", "item_ids")
    }
    return annotated.withColumns(
        {**array_columns, "contaminated": col("hit_words").isNotNull()}
    )


def _words(text: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, _CAPITALS, _CAPITALS.lower())
    )
    return array_remove(split(lowercased, _SEPARATORS), "")


def _hash_shingle(words_column: str, start: Column, width: int) -> Column:
    return xxhash64(
        lit(width), *(get(words_column, start + offset) for offset in range(width))
    )


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    tokenized = items.select("item_id", _words(text_or_empty()).alias("words")).where(
        F.size("words") > 0
    )
    starts = explode(
        sequence(lit(1), greatest(lit(1), F.size("words") - window_words + 1))
    )
    window = F.slice("words", col("start"), window_words).alias("window")
    return tokenized.withColumn("start", starts).select("item_id", window).distinct()


def _build_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    with_width = windows.withColumn(
        "width", least(F.size("window"), lit(shingle_words))
    )
    with_offset = with_width.withColumn(
        "offset", explode(sequence(lit(0), F.size("window") - col("width")))
    )
    widths = range(1, shingle_words + 1)
    by_width = (
        when(col("width") == width, _hash_shingle("window", col("offset"), width))
        for width in widths
    )
    return with_offset.withColumn("shingle", coalesce(*by_width))


def _build_document_shingles(
    tokenized: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return one row per shingle with only its surrounding words, to avoid shuffling whole documents."""
    exploded = tokenized.select(
        *DOCUMENT_KEY_COLUMNS,
        "words",
        posexplode_outer("words").alias("position", "word"),
    )
    shingles = [_hash_shingle("words", col("position"), width) for width in widths]
    context_start = greatest(lit(0), col("position") - window_words + 1)
    return exploded.select(
        *DOCUMENT_KEY_COLUMNS,
        "position",
        F.size("words").alias("n_words"),
        context_start.alias("first_nearby"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("nearby"),
        (shingles[0] if len(shingles) == 1 else explode(array(*shingles))).alias(
            "shingle"
        ),
    )


def _find_window_matches(
    doc_shingles: DataFrame, prefixes: DataFrame, broadcast_rows: int
) -> DataFrame:
    """Return the windows that match a document at the ``start`` position implied by their prefix shingle.

    Each document's first position is retained even without a match, to preserve its ``n_words``.
    """
    hashes = broadcast_if_small(
        prefixes.select(col("prefix").alias("match")).distinct(), broadcast_rows
    )
    is_first = zeroifnull("position") == 0
    candidates = doc_shingles.join(hashes, expr("shingle = match"), "left").where(
        col("match").isNotNull() | is_first
    )

    start = col("position") - col("offset")
    size = F.size("window")
    in_bounds = (start >= 0) & (start + size <= col("n_words"))
    words_match = F.slice("nearby", start - col("first_nearby") + 1, size) == col(
        "window"
    )
    verified = candidates.join(
        prefixes, expr("shingle = prefix") & when(in_bounds, words_match), "left"
    )
    verified = verified.where(col("offset").isNotNull() | is_first)
    return verified.select(
        *DOCUMENT_KEY_COLUMNS,
        col("n_words").cast("long"),
        "window",
        start.alias("start"),
    )


def _aggregate_by_document(matches: DataFrame, windows: DataFrame) -> DataFrame:
    positions = sequence("start", col("start") + F.size("window") - 1)
    window_hits = matches.groupBy(*DOCUMENT_KEY_COLUMNS, "window").agg(
        flatten(collect_set(positions)).alias("covered")
    )
    return (
        join_lookup(window_hits, windows, ["window"])
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            sort_array(array_distinct(flatten(collect_set("covered")))).alias(
                "hit_words"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
