"""Question answering over numbered passages."""

import math
import re
from collections import Counter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat,
    format_string,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from tractwise.models.completion import TextModel, complete
from tractwise.models.embedding import split_terms

INSTRUCTION = "Answer the question on the next line from the numbered passages alone, and cite them like [1]."
NO_ANSWER = "The reports don't say."


def answer(question: Column, passages: Column, model: TextModel) -> Column:
    """Return the model's answer. The prompt has one line each for the instruction, the question and every passage."""

    def collapse_whitespace(text: Column) -> Column:
        return regexp_replace(text, r"(?U)\s+", " ")

    numbered = transform(
        passages,
        lambda passage, i: format_string(
            "[%d] %s", i + 1, collapse_whitespace(passage)
        ),
    )
    lines = concat(array(lit(INSTRUCTION), collapse_whitespace(question)), numbered)
    return complete(array_join(lines, "\n"), model)


def extract_cited_sources(response: Column, sources: Column) -> Column:
    """Return the distinct sources cited in the response, ignoring out-of-range citation numbers."""
    citations = regexp_extract_all(response, lit(r"\[([0-9]{1,6})\]")).cast(
        "array<int>"
    )
    return array_distinct(
        array_compact(transform(citations, lambda citation: get(sources, citation - 1)))
    )


def quote_best_sentences(prompts: list[str], sentences: int = 2) -> list[str]:
    """Quote the sentences that best match each question, as an offline substitute for a language model."""
    return [_extractive_answer(prompt, sentences) for prompt in prompts]


def _extractive_answer(prompt: str, sentences: int) -> str:
    _, question, *passages = prompt.split("\n")
    question_terms = set(split_terms(question))
    matches = {}
    for passage in passages:
        citation, _, text = passage.partition(" ")
        for sentence in re.split(
            r"(?<=[.!?]) ", re.sub(r"\[([0-9]+)\]", r"(\1)", text)
        ):
            if matched_terms := question_terms.intersection(split_terms(sentence)):
                matches.setdefault(sentence.strip(), (citation, matched_terms))
    term_counts = Counter(
        term for _, matched_terms in matches.values() for term in matched_terms
    )
    ranked = sorted(
        matches,
        key=lambda sentence: -math.fsum(
            1 / term_counts[term] for term in matches[sentence][1]
        ),
    )
    return (
        " ".join(
            f"{sentence} {matches[sentence][0]}" for sentence in ranked[:sentences]
        )
        or NO_ANSWER
    )
