import math
import re
import statistics
from functools import cache
from itertools import pairwise

from tests.brute_force.common import key_getter, distinct, group_by, mean, table

APPENDIX_PAGES = range(262, 502)


class Page:
    def __init__(self, file_name, page_number, words):
        self.key = {"file_name": file_name, "page_number": page_number}
        self.words = [word for word in distinct(words) if (word["text"] or "").strip()]
        word_coords = [(word["x0"], word["x1"], word["top"]) for word in self.words]
        self.failed = any(
            None in coords
            or not all(map(math.isfinite, coords))
            or coords[1] < coords[0]
            for coords in word_coords
        )
        self.lines = [] if self.failed else self._lines()
        self.cells = {}
        self.headers = []
        self.names = []
        self.body = []
        if len(self.lines) >= 10:
            self.header_start = self.lines.index([]) + 1 if [] in self.lines[:10] else 0
            self._find_cells()
            self._find_header()

    def _lines(self):
        lines = []
        for word in sorted(self.words, key=key_getter("top")):
            if not lines or word["top"] - lines[-1][-1]["top"] > 4:
                lines.append([])
            lines[-1].append(word)
        gaps = [
            next_line[0]["top"] - prev_line[0]["top"]
            for prev_line, next_line in pairwise(lines)
        ]
        rows = lines[:1]
        for gap, line in zip(gaps, lines[1:]):
            rows += [[], line] if gap > 1.5 * statistics.median(gaps) else [line]
        return rows

    def _find_cells(self):
        indexed_words = [
            word | {"row": row} for row, line in enumerate(self.lines) for word in line
        ]
        col_idx, right_edge = -1, -math.inf
        for word in sorted(indexed_words, key=key_getter("x0", "top", "text")):
            in_table = word["row"] >= self.header_start
            if in_table:
                col_idx = col_idx + (word["x0"] - right_edge > 4)
                right_edge = max(right_edge, word["x1"])
            self.cells.setdefault((word["row"], col_idx if in_table else 0), []).append(
                word["text"]
            )
        self.cells = {
            cell_key: " ".join(texts) for cell_key, texts in self.cells.items()
        }
        self.columns = range(col_idx + 1)

    def _find_header(self):
        self.header_end = self.header_start
        while self.header_end < 9 and (self.header_end, 0) not in self.cells:
            self.header_end += 1
        rows = range(self.header_start, self.header_end + 1)
        self.headers = [
            " ".join(self.cells[r, c] for r in rows if (r, c) in self.cells)
            for c in self.columns
        ]
        names = [
            header.replace("\n", " ").strip()[:80] or f"COL{c:03d}"
            for c, header in enumerate(self.headers)
        ]
        self.names = [
            f"c_{c:03d}" if n.lower() in map(str.lower, names[c + 1 :]) else n
            for c, n in enumerate(names)
        ]
        rows = [
            row for row, line in enumerate(self.lines) if line and row > self.header_end
        ]
        self.body = [
            [self.cells.get((r, c), "").replace("\n", " ") for c in self.columns]
            for r in rows
        ]

    def long_form(self, row_offset=0):
        for row_no, row in enumerate(self.body, row_offset):
            for col_idx, value in enumerate(row):
                yield (
                    self.key
                    | {
                        "row_no": row_no,
                        "col_idx": col_idx,
                        "column_name": self.names[col_idx],
                        "value": value,
                    }
                )


@cache
def pages(data_dir):
    words_by_page = group_by(
        table(data_dir, "report_words"), key_getter("file_name", "page_number")
    )
    return [Page(*key, words_by_page[key]) for key in sorted(words_by_page)]


def report_table_grid(data_dir):
    for page in pages(data_dir):
        for (row_idx, col_idx), value in page.cells.items():
            yield page.key | {"row_idx": row_idx, "col_idx": col_idx, "value": value}


def report_table_headers(data_dir):
    for page in pages(data_dir):
        for col_idx, (header, name) in enumerate(zip(page.headers, page.names)):
            yield (
                page.key
                | {
                    "col_idx": col_idx,
                    "last_header_row": page.header_end,
                    "header": header,
                    "column_name": name,
                }
            )


def report_tables(data_dir):
    for page in pages(data_dir):
        if (page_no := page.key["page_number"]) in APPENDIX_PAGES:
            yield from (
                cell | {"table_name": f"TABLE_{page_no}_001"}
                for cell in page.long_form()
            )


def report_page_outcomes(data_dir):
    for page in pages(data_dir):
        outcome = "error" if page.failed else "extracted" if page.cells else "skipped"
        yield (
            page.key
            | {
                "outcome": outcome,
                "n_words": len(page.words),
                "n_rows": None if page.failed else len(page.lines),
            }
        )


def report_import_summary(data_dir):
    for file_name, file_pages in group_by(
        pages(data_dir), lambda page: page.key["file_name"]
    ).items():
        table_pages = [
            page_no
            for p in file_pages
            if p.cells and (page_no := p.key["page_number"]) in APPENDIX_PAGES
        ]
        yield {
            "file_name": file_name,
            "n_tables": len(table_pages),
            "n_without": 240 - len(table_pages),
            "first_without": min(set(APPENDIX_PAGES) - set(table_pages), default=None),
            "tables_created": ", ".join(
                f"TABLE_{page_no}_001" for page_no in table_pages
            )
            or "none",
        }


def report_tables_stitched(data_dir):
    tables = []
    for page in (page for page in pages(data_dir) if page.body):
        prev_page_key = page.key | {"page_number": page.key["page_number"] - 1}
        if not tables or (tables[-1][-1].key, tables[-1][-1].names) != (
            prev_page_key,
            page.names,
        ):
            tables.append([])
        tables[-1].append(page)
    for table_pages in tables:
        page_range = {
            "first_page": table_pages[0].key["page_number"],
            "last_page": table_pages[-1].key["page_number"],
        }
        for i, page in enumerate(table_pages):
            yield from (
                cell | page_range
                for cell in page.long_form(
                    sum(len(prev.body) for prev in table_pages[:i])
                )
            )


def report_measurements(data_dir):
    measurement_pages = (
        page
        for page in pages(data_dir)
        if {"Analyte", "Result", "Units"} <= set(page.names)
    )
    rows = (
        dict(zip(page.names, row)) | page.key
        for page in measurement_pages
        for row in page.body
    )
    for (file_name, analyte, units), group in group_by(
        rows, key_getter("file_name", "Analyte", "Units")
    ).items():
        results = [row["Result"] for row in group]
        normalized_results = [result.replace(",", "") for result in results]
        detected = [
            float(text)
            for text in normalized_results
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
        ]
        n_not_detected = sum(
            result == "ND" or result.startswith("<") for result in results
        )
        if analyte:
            yield {
                "file_name": file_name,
                "analyte": analyte,
                "units": units,
                "n_detected": len(detected),
                "n_not_detected": n_not_detected,
                "n_unreadable": len(results) - len(detected) - n_not_detected,
                "mean_result": mean(detected),
                "max_result": max(detected, default=None),
            }
