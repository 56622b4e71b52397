import json

from tests.support import collect_sorted_tuples
from tractwise.plans.report_pdfs import decode_reports


def test_decoding_preserves_layout_and_logs_failures(warehouse):
    class FakePdf(list):
        """Fake PDF reader. Each file is a JSON list of pages, and each page is a list of ``(x0, top, text)``."""

        def words(self, page_number):
            return [
                (x0, x0 + 4 * len(text), top, text)
                for x0, top, text in self[page_number - 1]
            ]

    table_page = [
        (0, 10, "Title"),
        (0, 40, "Site"),
        (40, 40, "Result"),
        (0, 50, "N-1"),
        (40, 50, "1.5"),
        (40, 60, "2"),
    ]
    file_store = warehouse.files("pdfs")
    # The corrupt page and truncated file are synthetic test data.
    file_store.write(
        "r/a.PDF", json.dumps([table_page, None, [], [(20_000, 0, "far")]]).encode()
    )
    file_store.write("r/cut.pdf", b"[[")
    file_store.write("r/notes.txt", b"no report")
    pages_df = decode_reports(
        file_store,
        warehouse,
        lambda content: FakePdf(json.loads(content)),
        pages_per_task=2,
    )
    assert collect_sorted_tuples(pages_df.drop("message")) == [
        (
            "r/a.PDF",
            1,
            "decoded",
            6,
            "Title\n\nSite      Result\nN-1       1.5\n          2",
        ),
        ("r/a.PDF", 2, "error", None, None),
        ("r/a.PDF", 3, "decoded", 0, None),
        ("r/a.PDF", 4, "decoded", 1, " " * 5000 + "far"),
        ("r/cut.pdf", None, "error", None, None),
    ]
    assert warehouse.table("report_words").read().count() == 7
