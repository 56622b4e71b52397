"""Small test corpora and assertion helpers. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import collect_sorted_tuples
from tractwise.sources.inputs import create_literal_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_SYLLABLES = "ka lo mi ne su ta vo ré ü an el or".split()


def prose(seed, n_words):
    """Generate random text with a skewed word frequency distribution, as in natural language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3))))
        for _ in range(n_words)
    )


def edited(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = rng.choice(_SYLLABLES)
    return " ".join(words)


def edge_case_documents():
    """Return ``(doc_id, text)`` rows covering every edge case the operators must handle."""
    passage = prose("passage", 70)
    base = prose("base", 300)
    return [
        *((i, prose(i, 5 + 13 * i)) for i in range(20)),
        *(
            (20 + i, f"{prose(-i, 40)}\n{passage}\n{prose(f'end{i}', 30)}")
            for i in range(1, 8)
        ),
        *((30 + i, edited(base, i, i)) for i in range(12)),
        (50, None),
        (51, ""),
        (52, " \t\r\n\x0b\x0c "),
        (53, "one"),
        (54, "ONE"),
        (
            55,
            "École ΣΟΦΟΣ İ K \u00a0 x\u2003y \U0001f600 nul\0byte #*$%&|<> it's  <|endoftext|>  \n\n  end  ",
        ),
        (56, "a" * 3000),
        (57, "ab " * 700),
        (62, f"{prose('before', 30)} {'xyz' * 80} {prose('after', 30)}"),
        (58, "same line\n\n \n \nsame line\r\nsame line\nother\nsame line"),
        (59, prose("very long", 60_000)),
        (60, prose("repeated row", 80)),
        (60, prose("repeated row", 80)),
        (61, prose("one id", 60)),
        (61, prose("two texts", 60)),
        (None, prose("no id", 60)),
        (None, base),
        (None, None),
        (-(1 << 63), base.upper()),
    ]


def documents(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)


def write_corpus(folder, **tables):
    """Write all corpus tables as Parquet. Short rows are padded with nulls, and omitted tables are written empty."""
    for table, ddl in SCHEMAS.items():
        schema = pa.schema(
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, ddl.split(","))
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(table, [])]
        Path(folder, f"{table}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], schema),
                Path(folder, f"{table}.parquet/{part}.parquet"),
            )
    return str(folder)


def read_rows(folder, table, *columns):
    return list(
        zip(
            *pq.read_table(Path(folder, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_rows(actual_df, expected):
    expected = sorted(
        expected, key=lambda row: [(value is not None, value) for value in row]
    )
    approx_rows = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
    assert collect_sorted_tuples(actual_df) == approx_rows


def assert_preserves_other_columns(operator, df, *internal_names):
    """Assert that the operator overwrites input columns named like its outputs and leaves all others unchanged."""
    baseline_df = operator(df)
    output_cols = [name for name in baseline_df.columns if name not in df.columns]
    extra_cols = [
        "text_hash",
        "_fields",
        "_left_doc_id",
        "_right_text_hash",
        "count",
        *internal_names,
    ]
    actual_df = operator(
        df.withColumns({name: lit("extra") for name in (*output_cols, *extra_cols)})
    )
    assert sorted(actual_df.columns) == sorted([*baseline_df.columns, *extra_cols])
    assert_rows(
        actual_df.select(*baseline_df.columns, *extra_cols),
        [
            (*row, *["extra"] * len(extra_cols))
            for row in collect_sorted_tuples(baseline_df)
        ],
    )
