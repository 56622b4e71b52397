"""Severity scoring for storm damage descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, when

from tractwise.functions.numbers import parse_as
from tractwise.functions.text import strip
from tractwise.models.completion import TextModel, complete
from tractwise.models.embedding import split_terms

INSTRUCTION = (
    "Rate the structural destruction in this storm damage report from 0.0 (none) to 1.0 (total). "
    "Reply with the number alone.\nReport: "
)
# Word stems found in damage reports, keyed by severity score.
SEVERITY_STEMS = {
    0.1: (
        "minor",
        "light",
        "scuff",
        "loose",
        "twig",
        "limb",
        "branch",
        "gutter",
        "shingle",
        "lean",
        "tilt",
        "bent",
    ),
    0.3: (
        "broken",
        "peel",
        "uproot",
        "push",
        "lift",
        "expos",
        "overturn",
        "crack",
        "shatter",
    ),
    0.5: ("snap", "torn", "shift", "roll", "ripp", "unroof"),
    0.7: ("collaps", "destroy", "buckl", "thrown", "gone", "crush"),
    0.9: ("rubble", "stripp", "debark", "demolish", "flatten"),
    1.0: ("swept", "leveled", "levelled", "obliterat"),
}


def with_severity(df: DataFrame, description: Column, model: TextModel) -> DataFrame:
    """Add the model's score as ``damage_estimate``, or null if the response is not a plain number from 0 to 1."""
    responses = df.withColumn(
        "_reply", strip(complete(concat(lit(INSTRUCTION), description), model))
    )
    score = when(
        parse_as("_reply", "double").between(0, 1), parse_as("_reply", "decimal(3,2)")
    )
    return responses.withColumn("damage_estimate", score).drop("_reply")


def keyword_severity(prompts: list[str]) -> list[str]:
    """Score each report by its most severe keyword, as an offline substitute for a language model."""
    return [_score_by_keywords(prompt) for prompt in prompts]


def _score_by_keywords(prompt: str) -> str:
    terms = split_terms(prompt.removeprefix(INSTRUCTION))
    if not terms:
        return "There is nothing to rate."
    scores = [
        score
        for score, stems in SEVERITY_STEMS.items()
        if any(term.startswith(stems) for term in terms)
    ]
    return str(max(scores, default=0.2))
