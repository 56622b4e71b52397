"""Parse JSON documents of any size, with the type checks and numeric precision that variant casts lack."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    is_variant_null,
    lit,
    posexplode_outer,
    regexp_replace,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_variant_get,
    when,
)

from tractwise.functions.evaluation import evaluate_once

# Parse each feature as a separate variant, so the variant size limit doesn't apply to the whole document.
FEATURES_FIELD = "features: array<variant>"

_PAIR, _END = "pair_5f0c1b7e", "end_5f0c1b7e"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Variants store numbers with an exponent or 38 digits as doubles. To preserve precision, such fields are rewritten before
# parsing as strings prefixed with this Unicode noncharacter. The functions below treat those strings as numbers.
_NUMBER_SENTINEL = "\ufdd0"
_INEXACT_NUMBER_PATTERN = r"(?=-?[0-9.]++[eE]|-?[0-9.]{38})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_INEXACT_NUMBER_PATTERN = rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+{_INEXACT_NUMBER_PATTERN}))*+:\s*+)({_INEXACT_NUMBER_PATTERN})'
# Matches a string or boolean as the first or second coordinate of a position, which a cast would coerce to a number.
_NON_NUMERIC_POSITION = r'\[(?:[^\[\],]*,)?["tf]'


def with_parsed_json(df: DataFrame, json_col: str, fields_ddl: str) -> DataFrame:
    """Parse ``json_col`` into a ``document`` struct with the given fields; null unless it is exactly one JSON object.

    Duplicate keys keep the last value. Spark only exposes this as a session config, which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    tagged_json = regexp_replace(
        json_col, _NEXT_INEXACT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    lossless_json = when(
        col(json_col).rlike(rf":\s*+{_INEXACT_NUMBER_PATTERN}"), tagged_json
    ).otherwise(col(json_col))
    # Spark's parser ignores content after the first value. Append an end marker to force it to read the whole input.
    wrapped_json = concat(
        lit(f'{{"{_PAIR}":['), lossless_json, lit(f',{{"{_END}":true}}]}}')
    )
    parsed = from_json(
        wrapped_json,
        f"{_PAIR} array<struct<{fields_ddl}, {_END}: boolean>>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        return when(
            result.fault.isNull() & get(result[_PAIR], 1)[_END],
            result[_PAIR][0].dropFields(_END),
        )

    return df.withColumn(
        "document", evaluate_once(transform(array(parsed), unwrap_if_valid)[0])
    )


def explode_features(responses_df: DataFrame, feature_type: str) -> DataFrame:
    """Explode each JSON ``body`` into one row per ``feature``, with its ``pos`` and the body's ``n_features``.

    Features that don't match ``feature_type`` are null. A body without features produces one row with a null ``pos``.
    Its ``n_features`` is also null if the body is not a JSON object with a ``features`` array.
    """
    passthrough_cols = responses_df.drop("body").columns
    features = col("document.features")
    parsed_df = with_parsed_json(responses_df, "body", FEATURES_FIELD)
    parsed_df = parsed_df.select(
        *passthrough_cols, features, array_size(features).alias("n_features")
    )
    exploded_df = parsed_df.select(
        *passthrough_cols,
        "n_features",
        posexplode_outer("features").alias("pos", "feature"),
    )
    return exploded_df.withColumn(
        "feature", try_variant_get("feature", "$", feature_type)
    )


def json_text(value: Column) -> Column:
    """Serialize a variant to JSON, mapping JSON null to SQL null."""
    return when(
        ~is_variant_null(value),
        regexp_replace(to_json(value), f'"{_NUMBER_SENTINEL}([^"]*)"', "$1"),
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    type_names = expr(
        "map('VOID', 'null', 'BOOL', 'boolean', 'STRI', 'string', 'ARRA', 'array', 'OBJE', 'object')"
    )
    type_name = coalesce(
        type_names[substring(schema_of_variant(value), 1, 4)], lit("number")
    )
    return when(to_json(value).startswith(f'"{_NUMBER_SENTINEL}'), "number").otherwise(
        type_name
    )


def json_number(document: Column, path: str) -> Column:
    """Extract the JSON number at ``path`` as a double. Other values, including quoted numbers, return null."""
    return json_text(try_variant_get(document, path, "variant")).try_cast("double")


def number_text(value: str) -> Column:
    """Return a quoted or unquoted numeric variant as a string. Other non-null values yield non-numeric text.

    This is several times faster than a cast to string.
    """
    return expr(
        f"""trim(BOTH '"{_NUMBER_SENTINEL}' FROM nullif(to_json({value}), 'null'))"""
    )


def normalize_json_string(value: str) -> Column:
    """Strip the number sentinel from a field parsed as a string, expanding integers in scientific notation."""
    literal = f"substring({value}, 2)"
    as_double = f"try_cast({literal} AS double)"
    as_decimal = f"try_cast({literal} AS decimal(38, 0))"
    normalized = f"if(abs({as_double}) BETWEEN 1 AND 1e37 AND {as_double} % 1 = 0, string({as_decimal}), {literal})"
    return expr(f"if(startswith({value}, '{_NUMBER_SENTINEL}'), {normalized}, {value})")


def json_positions(value: Column, depth: int) -> Column:
    """Parse positions nested ``depth`` arrays deep into arrays of doubles.

    Longitude and latitude must be JSON numbers: any other value makes either that coordinate
    or the whole result null.
    """
    array_type = "array<" * (depth + 1) + "double" + ">" * (depth + 1)
    # Parsing the JSON text is twice as fast as casting each number, but rejects even a non-numeric elevation.
    parsed = from_json(to_json(value), array_type, {"allowNonNumericNumbers": "false"})
    fallback = when(
        ~to_json(value).rlike(_NON_NUMERIC_POSITION),
        try_variant_get(value, "$", array_type),
    )
    return coalesce(parsed, fallback)
