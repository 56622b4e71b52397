"""Text completion. A model is any picklable callable that takes a list of prompts and returns a response for each."""

import logging
import time
from collections.abc import Callable, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

TextModel = Callable[[list[str]], Sequence[str]]

PROMPTS_PER_CALL = 64
# Delay in seconds before each attempt to call the model.
RETRY_DELAYS = (0, 0.25, 1)


def complete(prompt: Column, model: TextModel) -> Column:
    """Return the model's response to each non-null prompt.

    Failed batches are retried with backoff, then one prompt at a time. A prompt that still fails is logged and yields
    null. If every prompt in a multi-prompt batch fails, the model is assumed to be unavailable and the task fails
    rather than writing only nulls.
    """

    def complete_batch(prompts: pa.Array) -> pa.Array:
        batches = batched(prompts.drop_null().to_pylist(), PROMPTS_PER_CALL)
        responses = (
            response for batch in batches for response in _ask(model, list(batch))
        )
        return pa.array(
            [
                next(responses) if valid else None
                for valid in prompts.is_valid().to_pylist()
            ],
            pa.string(),
        )

    return arrow_udf(complete_batch, "string")(prompt)


def _ask(model: TextModel, prompts: list[str]) -> list[str | None]:
    for delay in RETRY_DELAYS:
        time.sleep(delay)
        try:
            return [
                str(response)
                for _, response in zip(prompts, model(prompts), strict=True)
            ]
        except Exception:
            logging.getLogger("tractwise").exception(
                "The text model failed on %d prompts.", len(prompts)
            )
    if len(prompts) == 1:
        return [None]
    responses = [_ask(model, [prompt])[0] for prompt in prompts]
    if all(response is None for response in responses):
        raise RuntimeError(f"The text model answered none of {len(prompts)} prompts.")
    return responses
