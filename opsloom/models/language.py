"""Running a language model over a column of prompts.

Jobs accept any :class:`LanguageModel`. To use a hosted or local model, wrap its client in
:class:`ClientModel`. The defaults fill templates, so that every job runs without a network.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from opsloom.operators.sizing import repartition_for_parallelism

OFFLINE = "offline"

# A function from a batch of prompts to their replies, in the same order.
Client = Callable[[Sequence[str]], Sequence[str]]


class PromptRejected(Exception):
    """What a client raises when a prompt itself is at fault, so that asking again cannot help."""

    # Rejections are known by this mark. Tasks get a copy of this class, which is not the one that a client imports.
    rejects_prompt = True


def _is_rejection(error: Exception) -> bool:
    return getattr(error, "rejects_prompt", False)


class LanguageModel(Protocol):
    name: str

    def complete(self, rows: DataFrame, prompt: str) -> DataFrame:
        """Add ``response`` and ``error_message`` for the column ``prompt``; both are null for a null prompt."""


@dataclass(frozen=True)
class ClientModel:
    """A model reached from Python. ``connect`` runs at most once per task and returns a :data:`Client`.

    Null prompts are never sent, and equal prompts that arrive together are sent once. If a request raises
    :class:`PromptRejected`, its halves are tried separately until the prompts at fault stand alone, so only
    their rows get an error. Any other error is an outage: the request is repeated after each of the
    ``retry_seconds``, and then the job fails. Every action on the result asks the model again: store what is
    read twice.
    """

    name: str
    connect: Callable[[], Client]
    prompts_per_request: int = 64
    retry_seconds: Sequence[float] = (1, 4, 15, 60)

    def complete(self, rows: DataFrame, prompt: str) -> DataFrame:
        connect = self.connect
        size = self.prompts_per_request
        retry_seconds = self.retry_seconds

        @arrow_udf("response string, error_message string")
        def ask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            client = _make_retrying_client(connect, retry_seconds)
            outcome_type = pa.struct(
                {"response": pa.string(), "error_message": pa.string()}
            )
            for batch in batches:
                encoded = batch.dictionary_encode()
                distinct = encoded.dictionary.to_pylist()
                requests = (
                    distinct[start : start + size]
                    for start in range(0, len(distinct), size)
                )
                outcomes = [
                    outcome
                    for request in requests
                    for outcome in _isolate_failures(client, request)
                ]
                yield pa.array(outcomes, outcome_type).take(encoded.indices)

        # As a deterministic function, it could be copied into a later filter and be called twice per row.
        answered = repartition_for_parallelism(rows).withColumn(
            "_outcome", ask.asNondeterministic()(prompt)
        )
        return answered.select(*rows.columns, "_outcome.*")


def _make_retrying_client(
    connect: Callable[[], Client], retry_seconds: Sequence[float]
) -> Client:
    """A client that connects when first needed, and anew after waiting out an outage."""
    connection = cache(connect)

    def request(prompts: Sequence[str]) -> Sequence[str]:
        for seconds in retry_seconds:
            try:
                return connection()(prompts)
            except Exception as error:
                if _is_rejection(error):
                    raise
                connection.cache_clear()
                time.sleep(seconds)
        return connection()(prompts)

    return request


def _isolate_failures(
    client: Client, prompts: Sequence[str]
) -> list[tuple[str | None, str | None]]:
    try:
        replies = list(client(prompts))
        if len(replies) != len(prompts) or not all(
            isinstance(reply, str) for reply in replies
        ):
            raise PromptRejected("The model did not return one text for each prompt")
        return [(reply, None) for reply in replies]
    except Exception as error:
        if not _is_rejection(error):
            raise
        if len(prompts) == 1:
            return [(None, f"{type(error).__name__}: {error}")]
    middle = len(prompts) // 2
    return _isolate_failures(client, prompts[:middle]) + _isolate_failures(
        client, prompts[middle:]
    )


def make_template_model(reply: Callable[[str], str]) -> ClientModel:
    """An offline model that answers each prompt with ``reply(prompt)``."""
    return ClientModel(
        OFFLINE, lambda: lambda prompts: [reply(prompt) for prompt in prompts]
    )


def make_stub_model(max_prompt_length: int = 4_000) -> ClientModel:
    """An offline model for any prompt. Like a hosted one, it rejects prompts beyond its context length."""

    def acknowledge(prompt: str) -> str:
        if len(prompt) > max_prompt_length:
            raise PromptRejected(
                f"The prompt has {len(prompt)} characters; the limit is {max_prompt_length}"
            )
        return f"Received a prompt of {len(prompt.split())} words and {len(prompt)} characters."

    return make_template_model(acknowledge)


def complete_with_status(
    rows: DataFrame, prompt: str, model: LanguageModel
) -> DataFrame:
    """Add ``response``, ``error_message`` and a ``status`` of ``ok``, ``error`` or, for null, ``skipped``."""
    status = when(col(prompt).isNull(), "skipped").when(
        col("error_message").isNotNull(), "error"
    )
    return model.complete(rows, prompt).withColumn("status", status.otherwise("ok"))
