"""Executor-side code for calling a hosted model. Depends only on the standard library."""

from __future__ import annotations

import random
import time
from collections.abc import Callable
from typing import Any, NamedTuple


class Request(NamedTuple):
    """A completion request. `attempt` starts at 1 and lets a client fall back to another model on retry."""

    system: str
    user: str
    model: str
    temperature: float
    max_tokens: int
    attempt: int = 1


class Completion(NamedTuple):
    """A completion result. `model` and `created` default to the requested model and the request time."""

    text: str
    prompt_tokens: int = 0
    completion_tokens: int = 0
    model: str | None = None
    created: int | None = None


Client = Callable[[Request], Completion]


def chat_completions_client(sdk: Any) -> Client:
    """Create a `Client` from any SDK object that exposes `chat.completions.create`."""

    def complete(request: Request) -> Completion:
        content_by_role = {"system": request.system, "user": request.user}
        response = sdk.chat.completions.create(
            model=request.model,
            messages=[
                {"role": role, "content": content}
                for role, content in content_by_role.items()
            ],
            temperature=request.temperature,
            max_tokens=request.max_tokens,
        )
        token_counts = response.usage.prompt_tokens, response.usage.completion_tokens
        return Completion(
            response.choices[0].message.content,
            *token_counts,
            response.model,
            response.created,
        )

    return complete


def call_with_retries(
    client: Client, request: Request, attempts: int, wait_seconds: float
) -> list[dict]:
    """Return a record of each attempt up to the first success. Errors are recorded so other rows can continue.

    Retries use exponential backoff, with jitter so that tasks don't retry at the same time.
    """
    attempt_log = []
    for attempt in range(1, attempts + 1):
        if attempt > 1 and wait_seconds:
            time.sleep(wait_seconds * 2 ** (attempt - 2) * random.uniform(1, 1.5))
        attempt_log.append(_call_once(client, request._replace(attempt=attempt)))
        if "error" not in attempt_log[-1]:
            break
    return attempt_log


def _call_once(client: Client, request: Request) -> dict:
    started_at = int(time.time())
    try:
        completion = client(request)
        if completion.text is None:
            raise ValueError("the model returned no text")
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
        return {
            "error": error,
            "model": request.model,
            "created": started_at,
            "received": int(time.time()),
        }
    return {
        "answer": completion.text,
        "model": completion.model or request.model,
        "created": completion.created or started_at,
        "received": int(time.time()),
        "prompt_tokens": completion.prompt_tokens,
        "completion_tokens": completion.completion_tokens,
        "total_tokens": completion.prompt_tokens + completion.completion_tokens,
    }
