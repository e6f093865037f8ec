"""Small support desk tables that cover as many edge cases per row as the schemas allow.

All chats, labels and malformed files here are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskloom.functions.summaries import HEADINGS
from deskloom.sources.result_files import STANDARD_HEADER
from deskloom.sources.tables import SCHEMAS, ddl
from tests.support import START_TIME, at

SKEWED_TICKET_ID = 7

DESCRIPTIONS = [
    (40, 1, "MONEY", "refund invoice coupon charged twice"),
    (10, 1, "DELIVERY", "parcel courier missing crushed waiting"),
    (20, 1, "CAFÉ", "crème brûlée"),
    (30, 1, "NO EDGES", "umbrella"),
    (35, 1, "BARE", "lonely"),
    (53, 2, "REFUND", "refund waiting 100% {context}"),
    (51, 2, "BILLED TWICE", 'charged "twice"\ninvoice'),
    (52, 2, "LOST", "parcel missing waiting"),
    (54, 2, "OOS (OUT OF STOCK)", "missing shelves"),
    (55, 2, "CRÈME", "crème brûlée"),
    (56, 2, "ORPHAN", "courier"),
]
EDGES = [
    ("Money", "REFUND"),
    ("MONEY", "BILLED TWICE"),
    ("money", "REFUND"),
    ("Delivery", "LOST"),
    ("Delivery", "REFUND"),
    ("Delivery", "OOS (OUT OF STOCK)"),
    ("Café", "CRÈME"),
    ("Bare", "UNDESCRIBED"),
]
ALIASES = {
    "REFUND": "Refund",
    "BILLED TWICE": "Billed - Twice",
    "LOST": "Lost",
    "GONE": "Lost",
    "OOS (OUT OF STOCK)": "OOS",
    "CREME": "Crème",
    "OOS": "OOS (OUT OF STOCK)",
}
BUSINESS_LABELS = [
    ("Money", "Back", "Refund"),
    ("Money", "Bills", "Billed  Twice"),
    ("Handover", "Vans", "Lost"),
    ("ÉTÉ", "Vans", "lost"),
    ("Handover", "Stock", "O.O.S"),
    ("Kitchen", "Lost", "Crème"),
]
HUMAN_LABELS = [
    "Refund",
    "Refund",
    "Lost",
    "Lost",
    "Billed - Twice",
    "OOS",
    "Crème",
    "lost",
    "Refund ",
]
EDGE_CASE_LABELS = [
    "",
    "a ; b",
    "a",
    "b ; c",
    "c",
    "￮",
    "😀",
    "OOS (OUT OF STOCK)",
    "UNKNOWN",
]
MODEL_PARENTS = ["MONEY", "DELIVERY", "DELIVERY", "CAFÉ", "BARE", "MONEY ", "Money", ""]
MODEL_LEAVES = [
    *ALIASES,
    "CRÈME",
    "ORPHAN",
    "1. REFUND",
    "refnud",
    "LST",
    "",
    "Lost",
    "GO😀NE",
    "X" * 30,
]
WORDS = (
    "refund invoice coupon charged twice parcel courier missing crushed waiting shelves crème BRÛLÉE "
    'umbrella lonely the a1b2c3 请帮我看一下 e-mail "quoted" ""twice"" """"fourfold"""" back\\slash , 😕'
).split()
WORD_SEPARATORS = [" ", " ", " ", "\n", "\r\n", "\r", " \n\n", "\xa0\n\t", "\n \n"]
CONFIDENCES = [
    1.0,
    20.0,
    20.5,
    40.0,
    80.0,
    80.5,
    95.0,
    95.0,
    95.0,
    100.0,
    100.0,
    0.0,
    -5.0,
    120.0,
]
ANSWER_TEMPLATES = [
    "%s",
    '{"category": "%s", "confidence": 85}',
    ' \n{"confidence": 20.5, "category": "%s", "note": {"category": "inner"}}\t',
    '{"category": "%s", "confidence": "61"}',
    '{"category": "%s", "confidence": "high"}',
    '{"category": "%s", "confidence": 1e2}',
    '{"category": "%s", "confidence": 0}',
    '{"category": ["%s"], "confidence": 40}',
    '{"Category": "%s", "confidence": true}',
    '```json\n{"category": "%s", "confidence": 85}\n```',
    '{"category": "%s", "confide',
    '{"category": "%s", "confidence": 85} thanks',
]


class Desk:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values, null: float = 0.06):
        return None if self.random.random() < null else self.random.choice(values)

    def ticket_id(self, null: float = 0.06):
        return (
            SKEWED_TICKET_ID
            if self.random.random() < 1 / 3
            else self.pick(range(-5, 120), null)
        )

    def words(self, max_words: int = 7) -> str:
        count = self.random.randint(0, max_words)
        return "".join(
            self.pick(WORDS, 0) + self.pick(WORD_SEPARATORS, 0) for _ in range(count)
        )

    def text(self):
        return self.pick(
            [f"user: {self.words()}\nagent: {self.words(2)}"] * 8 + ["", "n/a", " \r"]
        )

    def summary(self):
        values = [
            "n/a",
            "N/A",
            "",
            "Calm.",
            "\tCrème, then cross",
            "-Slow van\n- n/a -e-mail -- x - ",
            "-",
        ]
        sections = [
            self.pick([str, str, str.upper], 0)(heading)
            + ":"
            + self.pick([*values, self.words()], 0)
            for heading in self.random.choices(
                list(HEADINGS.values()), k=self.random.randint(0, 6)
            )
        ]
        return self.pick([self.words() + self.pick(WORD_SEPARATORS, 0).join(sections)])

    def label(self):
        return self.pick(HUMAN_LABELS * 4 + EDGE_CASE_LABELS)

    def tickets(self):
        for row_no in self.random.sample(range(1, 5000), 500):
            created_at = self.pick(
                [at(hours=self.random.randint(0, 400)), at(days=12, seconds=-1)]
            )
            labels = (
                self.pick(["Money", "Handover"]),
                self.label(),
                self.pick(["Desk"]),
                self.label(),
            )
            yield row_no, self.ticket_id(), created_at, self.text(), *labels

    def predictions(self):
        for row_no in self.random.sample(range(1, 5000), 600):
            file_index = self.pick(
                [0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 7] * 9 + list(range(8, 14)), 0
            )
            run = (
                f"run {file_index}.csv",
                at(hours=-7 * (file_index // 2)),
                ["b", "a", "c", "É"][file_index % 4],
            )
            true_label = self.label()
            yield (
                row_no,
                *run,
                self.ticket_id(),
                self.pick(["Money", "Handover", "money"]),
                self.pick(["Desk", "Fleet"]),
                self.text(),
                self.summary(),
                true_label,
                self.pick(MODEL_LEAVES),
                (
                    true_label
                    if true_label == "Lost"
                    else self.pick([true_label, self.label()])
                ),
                self.pick(MODEL_PARENTS),
                self.pick(range(2000)),
                self.pick(CONFIDENCES),
                self.pick(CONFIDENCES),
            )

    def reviewed_errors(self):
        for row_no in range(1, 120, 2):
            flag = self.pick(["1", "0", ""], null=0.7)
            labels = self.pick(["Money"]), self.pick(["Desk"]), self.label()
            yield row_no, self.ticket_id(), *labels, self.text(), self.summary(), 400, flag

    def model_calls(self):
        for call_id in self.random.sample(range(5000), 600):
            created_at = int(START_TIME.timestamp()) + self.pick(
                [*range(-70, 70), 300, 86_399, 86_458], 0
            )
            usage = {
                name: self.pick(range(90)) for name in ("prompt_tokens", "total_tokens")
            }
            stage = self.pick(["summary", "level_1", "level_1", "level_2", "other"], 0)
            label = self.pick(MODEL_PARENTS if stage == "level_1" else MODEL_LEAVES, 0)
            row = (
                call_id,
                self.pick(["r1", "r2"], 0),
                self.ticket_id(null=0),
                stage,
                self.pick(["small", "large"], 0),
                created_at,
                self.pick(range(created_at - 2, created_at + 9)),
                self.pick([usage]),
                self.pick([self.pick(ANSWER_TEMPLATES, 0) % label]),
                self.pick(["rate_limit", "timeout", ""], null=0.8),
            )
            yield from [row] * self.pick([1] * 20 + [2, 2, 9], 0)

    def chat_turns(self):
        for message_id in self.random.sample(range(5000), 500):
            sent_at = at(
                minutes=self.pick([0, 0, 29, 30, 60, 61, 95, 150], 0),
                microseconds=message_id % 2,
            )
            speaker = self.pick(["user", "user", "agent", "system", "User"])
            row = (
                message_id,
                self.ticket_id(null=0),
                sent_at,
                speaker,
                self.pick([self.words(3)]),
            )
            yield from [row] * self.pick([1] * 9 + [3], 0)

    def result_file(self) -> str:
        header = self.random.sample(STANDARD_HEADER, self.pick([12, 12, 12, 10, 5], 0))
        header += self.pick(
            [[], [], ["wrong_gt"], ["Text", "a.b`c", ""], ["level_1"]], 0
        )
        numbers = [
            "12",
            "-3",
            "7.5",
            "1,204",
            "high",
            " 4",
            "5d",
            "Infinity",
            "9" * 20,
            "NaN",
        ]
        generators = {
            "text": self.text,
            "summary": self.summary,
            "gt_category_2": self.label,
        }
        generators["level_2_category_2"] = self.label
        buffer = io.StringIO()
        newline = self.pick(["\n", "\r\n"], 0)
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL], 0)
        writer = csv.writer(buffer, lineterminator=newline, quoting=quoting)
        buffer.write(self.pick(["", "", newline], 0))
        writer.writerow(header)
        for _ in range(self.random.randint(0, 12)):
            record = [
                generators.get(name, lambda: self.pick([*numbers, "#N/A"]))()
                for name in header
            ]
            writer.writerows(
                self.pick(
                    [[record]] * 9 + [[record] * 2, [record[1:]], [record * 2], [[]]], 0
                )
            )
        content = buffer.getvalue()
        return self.pick(
            [content.rstrip("\r\n"), content + '1,"cut\n,off'] + [content] * 3, 0
        )

    def result_files(self):
        names = [
            "old/a.csv",
            "b.CSV",
            "c.txt",
            "é+%20#?.csv",
            *(f"run {i}.csv" for i in range(30)),
        ]
        yield from ((name, START_TIME, self.result_file()) for name in names)
        yield from [("empty.csv", START_TIME, ""), ("blank.csv", START_TIME, "\n\r\n")]

    def taxonomy_sheet(self):
        yield 0, None, None, "before_any_parent", "courier"
        for ordinal in self.random.sample(range(1, 500), 40):
            parent = self.pick(["Money", "delivery", "Café", "Große "], null=0.6)
            leaf = self.pick(
                ["refund", "Billed_twice", "lost", "crème_", "😀", "￮"], null=0.2
            )
            yield ordinal, parent, self.pick([self.words()], 0.2), leaf, self.pick(
                [self.words()], 0.2
            )

    def label_descriptions(self):
        return DESCRIPTIONS

    def label_edges(self):
        return [(ordinal, *edge) for ordinal, edge in enumerate(EDGES)]

    def label_aliases(self):
        return ALIASES.items()

    def business_labels(self):
        return [(ordinal, *path) for ordinal, path in enumerate(BUSINESS_LABELS)]

    def lookup_files(self):
        deep_tree = {
            "P": {"list": ["x", "x"], "keys": {"y": {}, "z": None}, "none": []},
            "Q": {},
        }
        payloads = [
            (
                "dictionary",
                '{"b": "1", "a": " \\u00e9\\"\\\\ ", "b": "{}", "": "$", "end": ""}',
            ),
            ("dictionary", '{"a": 1, "b": "x", "a": "mended"}'),
            ("dictionary", '{"a": "x", "b": 1}'),
            ("dictionary", '{"a": "x", "b": null}'),
            ("dictionary", '{"a": "x"} {"b": "y"}'),
            ("dictionary", '{"a": "x"},{"end":""}] and more'),
            ("dictionary", "{'a': 'x'}"),
            ("dictionary", '{"a": "cut'),
            ("dictionary", '[{"a": "x"}]'),
            ("dictionary", " {} "),
            ("dictionary", ""),
            (
                "edges",
                '{"straße": ["B", "A", "B"], "none": [], "p": ["old"], "P": ["C"], "p": ["[]"]}',
            ),
            ("edges", '{"p": ["A", 2]}'),
            ("edges", '{"p": "[\\"A\\"]"}'),
            ("edges", '{"p": {}, "q": ["A"]}'),
            (
                "tree",
                '{"P": {"z": {}, "a": {}, "z": {}}, "Empty": {}, "q": {"\\ud83d\\ude00": {}}}',
            ),
            ("tree", '{"P": ["a"]}'),
            ("tree", '{"P": {"a": "text"}}'),
            ("deep_tree", json.dumps({"Ticket Categories": deep_tree})),
            ("deep_tree", json.dumps(deep_tree)),
            ("deep_tree", '{"Ticket Categories": {"P": {"g": "leaf"}}}'),
            ("deep_tree", '{"Ticket Categories": ["P"]}'),
            ("list", '{"a": "x"}'),
            ("dictionary/string", '{"a": "x"}'),
        ]
        return [
            (f"release_{i}/aliases.json", *payload)
            for i, payload in enumerate(payloads)
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    generator = Desk(seed)
    for name, columns in SCHEMAS.items():
        rows = [
            dict(zip(columns, row, strict=True)) for row in getattr(generator, name)()
        ]
        generator.random.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(ddl(name)))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
