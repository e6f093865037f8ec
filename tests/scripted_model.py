"""A fake hosted model that returns scripted responses and records its calls."""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from pathlib import Path

from deskloom.models import Completion, HostedModel, Request
from deskloom.operators.taxonomy import Taxonomy
from tests.support import START_TIME, table

LABELS = {
    "new_category_1": "Money",
    "new_category_2": "Refund",
    "new_department": "Desk",
}


class RecordingModelFactory:
    """Factory for fake models that log calls from all processes to one shared file."""

    def __init__(self, log_dir: Path):
        self.log = log_dir / "calls.jsonl"
        self.log.touch()

    def calls(self) -> list[dict]:
        return [json.loads(line) for line in self.log.read_text().splitlines()]

    def model(
        self,
        answer: Callable[[Request], str] | None = None,
        refuses: str | None = None,
        **model_options,
    ) -> HostedModel:
        """Build a model that by default echoes a `PARENT>LEAF` chat as its summary and predicts those labels.

        A call fails if its response would equal `refuses`.
        """
        log_path = self.log

        def default_answer(request: Request) -> str:
            if request.max_tokens == 400:
                return request.user
            parent, _, leaf = request.user.partition(">")
            return (
                leaf
                if "\n\t" in request.system or "1. " not in request.system
                else parent
            )

        def complete(request: Request) -> Completion:
            start_time = time.time()
            try:
                text = (answer or default_answer)(request)
                return Completion(None if text == refuses else text, 7, 3)
            finally:
                with log_path.open("a") as file:
                    record = {
                        **request._asdict(),
                        "started": start_time,
                        "ended": time.time(),
                    }
                    file.write(json.dumps(record) + "\n")

        return HostedModel(
            lambda: complete,
            "scripted",
            **{"wait_seconds": 0, "max_in_flight": 4, **model_options},
        )


def tickets(spark, *texts):
    rows = [
        {"ticket_id": 100 + row_no, "text": text}
        for row_no, text in enumerate(texts, start=1)
    ]
    return table(
        spark, "tickets", rows, created_at=START_TIME, old_category_2="Old", **LABELS
    )


def reviewed(spark, *rows):
    return table(
        spark, "reviewed_errors", list(rows), gt_category_2="Refund", token_count=999
    )


def make_small_taxonomy(spark) -> Taxonomy:
    descriptions = [
        (2, 1, "MONEY", "refund invoice"),
        (1, 1, "VANS", "parcel courier"),
        (3, 2, "REFUND", "refund"),
        (4, 2, "INVOICE", "invoice"),
        (5, 2, "LOST", "parcel"),
    ]
    edges = [
        ("Money", "INVOICE"),
        ("Money", "REFUND"),
        ("Money", "REFUND"),
        ("Vans", "LOST"),
        ("Bare", "X"),
    ]
    return Taxonomy(
        table(spark, "label_descriptions", descriptions),
        table(
            spark,
            "label_edges",
            [(ordinal, *edge) for ordinal, edge in enumerate(edges)],
        ),
        table(spark, "label_aliases", [("REFUND", "Refund"), ("LOST", "Lost")]),
    )
