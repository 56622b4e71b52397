"""Parse key-value tables embedded as markup in a string column."""

from functools import partial
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace

from tractwise.functions.arrow import apply_scalar_udf


def repair_markup(text: Column) -> Column:
    """Escape each ``<`` that means "less than", as in ``<25%`` or ``< 5 m``."""
    return regexp_replace(text, "<(?=[0-9 ])", "&lt;")


def is_well_formed(text: Column) -> Column:
    """Check whether the text is a single well-formed XML element, ignoring surrounding whitespace."""
    return coalesce(
        apply_scalar_udf(
            lambda markup: _parse_xml(markup) is not None, "boolean", text
        ),
        lit(False),
    )


def extract_markup_properties(
    text: Column, row_tag: str = "tr", cell_tag: str = "td"
) -> Column:
    """Parse the table into a struct of ``keys`` and ``values`` arrays, or null if the markup is malformed.

    Each row with at least two cells yields a key-value pair. The key is the first cell's text, lowercased and with
    spaces replaced by ``_``. Empty keys are skipped and duplicate keys are kept.
    """
    parse = partial(_parse_properties, row_tag=row_tag, cell_tag=cell_tag)
    return apply_scalar_udf(
        parse, "struct<keys: array<string>, values: array<string>>", text
    )


def _parse_properties(
    markup: str, row_tag: str, cell_tag: str
) -> tuple[list[str], list[str]] | None:
    root = _parse_xml(markup)
    if root is None:
        return None
    keys, values = [], []
    for row in root.findall(row_tag):
        cells = row.findall(cell_tag)
        if len(cells) >= 2 and (label := _text(cells[0])):
            keys.append(label.lower().replace(" ", "_"))
            values.append(_text(cells[1]))
    return keys, values


def _text(cell: Element) -> str:
    return ("".join(cell.itertext()) if len(cell) else cell.text or "").strip()


def _parse_xml(markup: str) -> Element | None:
    """Parse with expat, because Spark's ``from_xml`` accepts text after the root and reorders mixed content."""
    markup = markup.strip(" \t\r\n")
    # Rejecting content outside the root element also rules out DTDs, which prevents entity expansion attacks.
    if (
        not markup.startswith("<")
        or markup.startswith(("<?", "<!"))
        or markup.endswith(("?>", "-->"))
    ):
        return None
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(markup, True)
    except expat.ExpatError:
        return None
    return builder.close()
