"""Pure-Python reference implementations of the corpus reports.

Each takes a list of ``(doc_id, text)`` tuples and yields rows in the column order of its report.
"""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items, n):
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def benchmark_overlap(docs, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    inverted_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in ngrams(words, min(10, len(words))):
                inverted_index[ngram].add(item_id)
    ngram_sizes = set(map(len, inverted_index))
    for doc_id, text in docs:
        words = tokenize(text)
        overlap = set()
        item_ids = set()
        for n in ngram_sizes:
            for i, ngram in enumerate(ngrams(words, n)):
                if ngram in inverted_index:
                    overlap.update(range(i, i + n))
                    item_ids |= inverted_index[ngram] - {None}
        yield doc_id, len(words), len(overlap), len(item_ids), sha256(
            ",".join(sorted(map(str, item_ids)))
        ), bool(overlap)


def duplicate_byte_masks(texts, length):
    """Yield a mask per byte string, marking bytes in any ``length``-byte window that repeats within the corpus."""
    counts = Counter(
        data[i : i + length] for data in texts for i in range(len(data) - length + 1)
    )
    for data in texts:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        yield bytes(mask)


def repeated_passages(docs, length=200):
    texts = [(text or "").encode() for _, text in docs]
    for (doc_id, _), data, mask in zip(
        docs, texts, duplicate_byte_masks(texts, length)
    ):
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        yield doc_id, len(data), sum(mask), len(re.findall(b"\1+", mask)), sha256(
            deduplicated
        )


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def unigram_scores(docs):
    tokenized = [[*split_words(lower_ascii(text)), None] for _, text in docs]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(docs, tokenized)
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for (doc_id, _), tokens in zip(docs, tokenized):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def context_tree_scores(training_texts, texts, depth):
    """Yield each text's log10 probability using the recursive definition of context tree weighting (CTW).

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """

    def iter_bits(text):
        data = (
            b"\xff" * depth
            + "".join(f"{word} " for word in split_words(lower_ascii(text))).encode()
            + b"\xff"
        )
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            yield from (
                (data[i - depth : i], bits[:bit_index], int(bits[bit_index]))
                for bit_index in range(8)
            )

    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in training_texts:
        for context, bits, bit in iter_bits(text):
            for offset in range(depth + 1):
                counts[context[offset:], bits][bit] += 1
                if offset:
                    children[context[offset:], bits].add(context[offset - 1 :])

    @cache
    def log_prob(context, bits, extra=None):
        bit_counts = list(counts[context, bits])
        subtrees = set(children[context, bits])
        if extra:
            bit_counts[extra[1]] += 1
        log_kt = sum(math.log(i + 0.5) for n in bit_counts for i in range(n)) - sum(
            math.log(i + 1) for i in range(sum(bit_counts))
        )
        if len(context) == depth:
            return log_kt
        updated = extra and extra[0][depth - len(context) - 1 :]
        log_split = sum(
            log_prob(child, bits, extra if child == updated else None)
            for child in subtrees | {updated} - {None}
        )
        return max(log_kt, log_split) + math.log(
            (1 + math.exp(-abs(log_kt - log_split))) / 2
        )

    for text in texts:
        scores = (
            log_prob(b"", bits, (context, bit)) - log_prob(b"", bits)
            for context, bits, bit in iter_bits(text)
        )
        yield sum(scores) / math.log(10)


def rule_statistics(docs):
    for doc_id, text in docs:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        word_ngrams = ngrams(words, 8)
        counts = Counter(word_ngrams)
        repeated = {
            i + offset
            for i, ngram in enumerate(word_ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 10 * len(repeated) > 3 * len(words)
        yield doc_id, len(words), sum(map(len, words)), n_symbols, len(lines) - len(
            set(lines)
        ), len(repeated), failed


def near_duplicate_groups(docs, threshold_pct=85):
    sets, inverted_index = [], defaultdict(list)
    for i, (_, text) in enumerate(docs):
        words = split_words(lower_ascii(text))
        sets.append(set(ngrams(words, min(5, len(words)))) if words else set())
        for shingle in sets[-1]:
            inverted_index[shingle].append(i)
    groups = [{i} for i in range(len(docs))]
    for a, b in {
        pair
        for indices in set(map(tuple, inverted_index.values()))
        for pair in combinations(indices, 2)
    }:
        if groups[a] is not groups[b] and 100 * len(
            sets[a] & sets[b]
        ) >= threshold_pct * len(sets[a] | sets[b]):
            for i in (union := groups[a] | groups[b]):
                groups[i] = union
    for (doc_id, _), shingles, group in zip(docs, sets, groups):
        component_id = min({docs[i][0] for i in group} - {None}, default=None)
        yield doc_id, len(shingles), component_id, doc_id == component_id


def closest_licences(docs, templates, threshold_pct=80):
    def bigrams(text):
        return set(
            ngrams(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")), 2)
        )

    references = [
        (licence, bigrams(text))
        for licence, text in templates
        if licence and text and bigrams(text)
    ]
    for doc_id, text in docs:
        text, matches = text or "", []
        separators = (r"\n(?:[^\w\n]|_)*\n", "\n", r"[.!?] +|\n")
        for passage in map(
            bigrams,
            {
                text,
                *(
                    part
                    for separator in separators
                    for part in re.split(separator, text)
                ),
            },
        ):
            scored = [
                (-2 * len(passage & ref) / (len(passage) + len(ref)), -len(ref), name)
                for name, ref in references
            ]
            matches += [
                match
                for match in sorted(scored)[:1]
                if -match[0] >= threshold_pct / 100
            ]
        best = min(matches, default=None)
        yield doc_id, best and best[2], best and -best[0], ",".join(
            sorted({match[2] for match in matches})
        )
