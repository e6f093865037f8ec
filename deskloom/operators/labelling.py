"""Model-agnostic steps for chat summarization and two-level labelling.

Each step appends its attempts to the row's `call_log` and updates `calls` and `token_count`. If a step
fails, `error` records the reason and no further calls are made for that row. A step whose answer is
already logged does not call the model again. Spark recomputes these steps on every action, so persist
the rows before reusing them, as `deskloom.plans.resumable` does.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    coalesce,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    sha2,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from deskloom.functions.answers import scored_answer
from deskloom.models.base import ATTEMPT_SCHEMA, Model, Models, as_step_models
from deskloom.models.prompts import LabelPrompt, SummaryPrompt
from deskloom.operators.joins import broadcast_if_small
from deskloom.operators.taxonomy import Taxonomy, option_lists, with_canonical_label
from deskloom.sources.scratch import stage

_CALL_LOG_TYPE = f"array<struct<{ATTEMPT_SCHEMA}, stage string, attempt int>>"


def reset_call_log(rows: DataFrame) -> DataFrame:
    """Initialize each row with an empty call log. Any existing `token_count` is reset."""
    return rows.withColumns(
        {
            "call_log": array().cast(_CALL_LOG_TYPE),
            "calls": lit(0),
            "token_count": lit(0).cast("bigint"),
            "error": lit(None).cast("string"),
        }
    )


def full_call_log() -> Column:
    """Return a saved row's call log with its `summary` restored, so that steps can resume after a failure."""

    def restore_summary(call: Column) -> Column:
        is_summary = (call["stage"] == "summary") & call["error"].isNull()
        return call.withField(
            "answer", when(is_summary, col("summary")).otherwise(call["answer"])
        )

    return transform("call_log", restore_summary)


def _make_model_transform(
    step: str, call_model: Callable[[Column], Column], text: Column
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that writes the answer from `call_model(text)` to the `step` column and logs each attempt.

    The log stores raw label answers for replay, but omits summaries to avoid storing them twice. The
    expressions are built once because every wave reuses them.
    """
    cached_answer = expr("try_element_at(_earlier, -1).answer")
    last_attempt = expr("try_element_at(_reply, -1)")

    def build_log_entry(attempt: Column, index: Column) -> Column:
        entry = attempt.withField("stage", lit(step)).withField(
            "attempt", size("_earlier") + index + 1
        )
        return (
            entry.withField("answer", lit(None).cast("string"))
            if step == "summary"
            else entry
        )

    column_updates = [
        {"_earlier": F.filter("call_log", lambda call: call["stage"] == step)},
        {"_asked": when(col("error").isNull() & cached_answer.isNull(), text)},
        {"_reply": call_model(col("_asked"))},
        {
            step: coalesce(cached_answer, last_attempt["answer"]),
            "call_log": coalesce(
                concat("call_log", transform("_reply", build_log_entry)), "call_log"
            ),
            "error": coalesce("error", last_attempt["error"]),
        },
        {
            "calls": size("call_log"),
            "token_count": expr(
                "aggregate(call_log.total_tokens, 0L, (sum, tokens) -> sum + coalesce(tokens, 0))"
            ),
        },
    ]

    def apply_step(rows: DataFrame) -> DataFrame:
        rows = rows if "call_log" in rows.columns else reset_call_log(rows)
        for columns in column_updates:
            rows = rows.withColumns(columns)
        return rows.drop("_earlier", "_asked", "_reply")

    return apply_step


def _add_step_barrier(rows: DataFrame, model: Model) -> DataFrame:
    """Insert a blocking sort so that a task never makes model calls for two steps at once.

    Apply this before adding the menu columns, or the sort would buffer and spill an option list per row.
    """
    if not model.max_tasks or "call_log" not in rows.columns:
        return rows
    # Spark eliminates a sort below a join unless there is a nondeterministic expression between them.
    return rows.sortWithinPartitions("calls").filter(spark_partition_id() >= 0)


class Summarizer:
    """A step that writes a `summary` of each row's `text`."""

    reads = "text"

    def __init__(self, model: Models, prompt: SummaryPrompt):
        model = as_step_models(model).summary
        self.models = [model]
        self.fingerprint = f"{model.name} {prompt}"
        self.summarized = _make_model_transform(
            "summary", lambda text: model.summarize(text, prompt), col("text")
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.summarized(rows)


class TwoLevelLabeller:
    """A step that adds `level_1`, `level_2` and `level_2_category_2` for each row's `summary`.

    The model first picks a parent. If the edges know that answer, it picks again among the
    parent's children, by the `leaf_prompt` if there is one; if not, the first answer stands for both
    levels. Answers are neither trimmed nor corrected: `routed` and `in_options` tell whether each was
    valid. A scored prompt also gives a `_confidence` and a `_status` for its level. The lookups come
    to the rows, which are not shuffled.
    """

    reads = "summary"

    def __init__(
        self,
        taxonomy: Taxonomy,
        model: Models,
        prompt: LabelPrompt,
        leaf_prompt: LabelPrompt | None = None,
    ):
        self.models = as_step_models(model)[1:]
        prompts = (prompt, leaf_prompt or prompt)
        self.aliases = taxonomy.aliases
        get_options = cache(
            lambda scored: option_lists(
                taxonomy.descriptions, taxonomy.edges, numbered=not scored
            )
        )
        level_1, level_2 = map(_LevelChoice, (1, 2), self.models, prompts)
        self.choices = level_1, level_2
        menus = level_1.menus(get_options(level_1.prompt.scored))
        menus = stage(
            menus.unionByName(
                level_2.menus(get_options(level_2.prompt.scored)),
                allowMissingColumns=True,
            )
        )
        self.first_menu = menus.filter(col("label_level") == 1).select("_menu_1")
        self.second_menus = broadcast_if_small(
            menus.filter(col("label_level") == 2).select(
                col("parent").alias("_parent"),
                "_menu_2",
                col("options.label_name").alias("_labels"),
            )
        )
        entries = menus.select("parent", "option_text", "max_chars").union(
            self.aliases.select("model_label", "canonical_label", lit(None))
        )
        digest, oversized_length = entries.agg(
            bit_xor(xxhash64("parent", "option_text")),
            F.max(
                when(length("option_text") > col("max_chars"), length("option_text"))
            ),
        ).first()
        if oversized_length:
            raise ValueError(
                f"an option list of {oversized_length} characters exceeds the model's max_option_chars"
            )
        self.fingerprint = f"{[model.name for model in self.models]} {prompts} {digest}"

    def __call__(self, rows: DataFrame) -> DataFrame:
        level_1, level_2 = self.choices
        rows = _add_step_barrier(rows, level_1.model)
        rows = level_1.made(
            rows.withColumns(
                {"_note": level_1.note, "_menu_1": self.first_menu.scalar()}
            )
        )
        rows = _add_step_barrier(rows, level_2.model)
        is_routed = col("_parent").isNotNull()
        model_input = when(
            is_routed, col("_note") if level_1.model == level_2.model else level_2.note
        )
        rows_with_options = rows.join(
            self.second_menus, col("level_1") == col("_parent"), "left"
        )
        labelled = level_2.made(
            rows_with_options.withColumn("_note", model_input)
        ).withColumns(
            {
                "routed": is_routed,
                "in_options": coalesce(
                    array_contains("_labels", col("level_2")), lit(False)
                ),
                "level_2": when(is_routed, col("level_2")).otherwise(col("level_1")),
            }
        )
        return with_canonical_label(
            labelled.drop("_note", "_parent", "_labels"), self.aliases
        )


class _LevelChoice:
    """Selects the label for one taxonomy level, using the `_note` and `_menu_<level>` columns."""

    def __init__(self, level: int, model: Model, prompt: LabelPrompt):
        self.level = level
        self.model = model
        self.prompt = prompt
        self.step = f"level_{level}"
        self.menu = f"_menu_{level}"
        self.note = model.note(coalesce("summary", lit("")))
        self.answered = _make_model_transform(
            self.step,
            lambda model_input: model.choose(model_input, col(self.menu), prompt),
            col("_note"),
        )

    def menus(self, options: DataFrame) -> DataFrame:
        menu = self.model.menu(col("options"), self.prompt.render(col("option_text")))
        menu_cols = {self.menu: menu, "max_chars": lit(self.model.max_option_chars)}
        return options.filter(col("label_level") == self.level).withColumns(menu_cols)

    def made(self, rows: DataFrame) -> DataFrame:
        labelled = self.answered(rows).drop(self.menu)
        step = self.step
        if not self.prompt.scored:
            return labelled
        scored = col("_scored")
        output_cols = {
            step: coalesce(scored["category"], col(step)),
            f"{step}_confidence": scored["confidence"],
            f"{step}_status": scored["status"],
        }
        parsed = when(col(step).isNotNull(), scored_answer(step))
        return (
            labelled.withColumn("_scored", parsed)
            .withColumns(output_cols)
            .drop("_scored")
        )


def build_label_requests(
    predictions: DataFrame,
    descriptions: DataFrame,
    edges: DataFrame,
    prompt: LabelPrompt,
) -> DataFrame:
    """Build the `system` and `user` messages for labelling each stored summary, without calling a model.

    Every summary gets a level-1 request, plus a level-2 request if its stored `level_1` is a known
    parent. Identical requests share a `request_hash`, so one answer can be reused for all of them.
    """
    options = option_lists(descriptions, edges, numbered=not prompt.scored)
    system_prompts = options.select(
        "label_level", "parent", prompt.render(col("option_text")).alias("system")
    )
    request_text = concat("system", lit("\n"), "summary")
    return (
        predictions.filter(col("summary").isNotNull())
        .withColumn("label_level", explode(lit([1, 2])))
        .withColumn(
            "parent", when(col("label_level") == 1, "").otherwise(col("level_1"))
        )
        .join(
            broadcast_if_small(system_prompts.withColumn("chars", length("system"))),
            ["label_level", "parent"],
        )
        .select(
            "row_no",
            "label_level",
            "system",
            col("summary").alias("user"),
            (col("chars").cast("bigint") + length("summary")).alias("prompt_chars"),
            sha2(request_text, 256).alias("request_hash"),
        )
    )
