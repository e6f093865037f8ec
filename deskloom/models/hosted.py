"""Call a hosted language model from an Arrow UDF on the executors, using a user-supplied client."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from deskloom.models import client
from deskloom.models.base import ATTEMPT_SCHEMA
from deskloom.models.client import Client, Request, call_with_retries
from deskloom.models.prompts import TEMPERATURE, LabelPrompt, SummaryPrompt

# Pickle the client module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(client)


@dataclass(frozen=True)
class HostedModel:
    """Sends each text to a client that `connect` creates once per task and the task's threads share.

    Jobs limit task concurrency so that at most `max_in_flight` requests are pending at once. Each call is
    tried up to `attempts` times, after which the error is recorded on its row.
    """

    connect: Callable[[], Client]
    name: str
    max_in_flight: int = 32
    threads_per_task: int = 4
    attempts: int = 3
    wait_seconds: float = 1.0
    rows_per_task: int = 100
    wave_seconds: float = 60.0
    max_option_chars: int = 10_000_000

    def __post_init__(self) -> None:
        if (
            min(
                self.max_in_flight,
                self.threads_per_task,
                self.attempts,
                self.rows_per_task,
            )
            < 1
        ):
            raise ValueError("the limits of a hosted model must be at least 1")

    @property
    def max_tasks(self) -> int:
        return max(self.max_in_flight // self.threads_per_task, 1)

    def summarize(self, text: Column, prompt: SummaryPrompt) -> Column:
        return self._ask(lit(prompt.text), text, prompt.max_tokens)

    def menu(self, options: Column, system_message: Column) -> Column:
        return system_message

    def note(self, text: Column) -> Column:
        return text

    def choose(
        self, prepared_text: Column, prepared_options: Column, prompt: LabelPrompt
    ) -> Column:
        return self._ask(prepared_options, prepared_text, prompt.max_tokens)

    def _ask(self, system_col: Column, user_col: Column, max_tokens: int) -> Column:
        connect = self.connect
        model_name = self.name
        max_attempts = self.attempts
        wait_seconds = self.wait_seconds
        n_threads = min(self.threads_per_task, self.max_in_flight)
        response_type = ArrayType(StructType.fromDDL(ATTEMPT_SCHEMA))
        arrow_response_type = to_arrow_type(response_type)

        @arrow_udf(response_type)
        def call_model(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            task_client = connect()

            def send_request(
                system_message: str, user_message: str | None
            ) -> list[dict] | None:
                if user_message is None:
                    return None
                request = Request(
                    system_message, user_message, model_name, TEMPERATURE, max_tokens
                )
                return call_with_retries(
                    task_client, request, max_attempts, wait_seconds
                )

            with ThreadPoolExecutor(n_threads) as pool:
                map_fn = pool.map if n_threads > 1 else map
                for system_messages, user_messages in batches:
                    yield pa.array(
                        list(
                            map_fn(
                                send_request,
                                system_messages.to_pylist(),
                                user_messages.to_pylist(),
                            )
                        ),
                        arrow_response_type,
                    )

        # Mark the UDF nondeterministic so the optimizer never duplicates a paid API call.
        return call_model.asNondeterministic()(system_col, user_col)
