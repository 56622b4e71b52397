import hashlib
import math
import re
import unicodedata
from collections import Counter
from functools import cache
from itertools import groupby, pairwise

from tests.brute_force.common import key_getter, mean, table


def pieces(text, size, separators=("\n#", "\n\n", "\n", " ")):
    if len(text) <= size:
        return [text]
    if not separators:
        return list(text)
    offsets = [
        0,
        *(match.start() for match in re.finditer(separators[0], text)),
        len(text),
    ]
    return [
        piece
        for start, end in pairwise(offsets)
        for piece in pieces(text[start:end], size, separators[1:])
    ]


def split(text, size=1500, overlap=200):
    chunks, buffer, length = [], [], 0
    for piece in pieces(text, size):
        if length + len(piece) > size:
            chunks.append("".join(buffer))
            while length > overlap or length + len(piece) > size:
                length -= len(buffer.pop(0))
        buffer.append(piece)
        length += len(piece)
    return [chunk for chunk in [*chunks, "".join(buffer)] if chunk.strip()]


def terms(text):
    runs = groupby(
        (text or "").lower(), lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(run) for is_term, run in runs if is_term]


def vector(text):
    counts = Counter(
        int(hashlib.md5(term.encode()).hexdigest()[:8], 16) % 1024
        for term in terms(text)
    )
    norm = math.hypot(*counts.values())
    return {dim: count / norm for dim, count in counts.items()}


@cache
def report_chunks(data_dir):
    uploads = sorted(
        table(data_dir, "report_texts"), key=key_getter("modified_at", "upload_id")
    )
    latest_uploads = {
        row["relative_path"]: row
        for row in uploads
        if row["relative_path"].startswith("reports/")
    }
    return [
        {
            "file_name": file_name,
            "pos": pos,
            "upload_id": upload["upload_id"],
            "chunk_text": text,
            "chunk_id": hashlib.sha256(text.encode()).hexdigest(),
            "vector": vector(text),
            "counts": Counter(terms(text)),
        }
        for file_name, upload in latest_uploads.items()
        for pos, text in enumerate(split(upload["text"] or ""))
    ]


def report_search_index(data_dir):
    for chunk in report_chunks(data_dir):
        yield from (
            chunk | {"dimension": dim, "weight": weight}
            for dim, weight in chunk["vector"].items()
        )


def search_index_refresh(data_dir):
    for chunk in report_chunks(data_dir):
        yield chunk | {
            "n_dimensions": len(chunk["vector"]),
            "max_weight": max(chunk["vector"].values(), default=None),
        }


def cosine_with(text):
    query_vector = vector(text)
    return lambda chunk: sum(
        weight * chunk["vector"].get(dim, 0) for dim, weight in query_vector.items()
    )


def rank_chunks(data_dir, score, prefix=None):
    """Return the chunks under the path prefix that have a positive score, ranked by descending score."""
    chunks = (
        chunk
        for chunk in report_chunks(data_dir)
        if chunk["file_name"].startswith(prefix or "")
    )
    hits = [
        chunk | {"score": chunk_score}
        for chunk in chunks
        if (chunk_score := score(chunk)) > 0
    ]
    hits.sort(key=lambda hit: (-round(hit["score"], 6), hit["file_name"], hit["pos"]))
    return [hit | {"hit_no": rank} for rank, hit in enumerate(hits, 1)]


def _run_search_requests(data_dir, make_scorer):
    for request in table(data_dir, "search_requests"):
        limit = 5 if request["max_hits"] is None else max(request["max_hits"], 0)
        yield from (
            request | hit
            for hit in rank_chunks(
                data_dir, make_scorer(request["query_text"]), request["path_prefix"]
            )[:limit]
        )


def report_search(data_dir):
    return rank_chunks(
        data_dir,
        cosine_with(
            "Which soil samples near the creek show high contamination levels?"
        ),
    )[:5]


@cache
def batch_search(data_dir):
    return list(_run_search_requests(data_dir, cosine_with))


@cache
def keyword_search(data_dir):
    chunks = report_chunks(data_dir)
    doc_freq = Counter(term for chunk in chunks for term in chunk["counts"])
    avg_doc_len = mean([chunk["counts"].total() for chunk in chunks])

    def score_term(term, term_freq):
        idf = math.log(
            1 + (len(chunks) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        return (
            idf
            * 2.2
            * term_freq[term]
            / (term_freq[term] + 1.2 * (0.25 + 0.75 * term_freq.total() / avg_doc_len))
        )

    def make_bm25_scorer(text):
        query_terms = set(terms(text))
        return lambda chunk: sum(
            score_term(term, chunk["counts"])
            for term in query_terms
            if term in chunk["counts"]
        )

    return list(_run_search_requests(data_dir, make_bm25_scorer))
