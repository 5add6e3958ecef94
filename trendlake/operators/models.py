"""Running a caller-supplied text model over a table of prompts.

The model is built once per partition from a factory and called on Arrow batches of
prompts. A batch that fails is retried row by row, so one bad prompt gives one error row
instead of failing the job. Retried tasks call the model again; callers that pay per call
should store the answers (the agent jobs do).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TextModel = Callable[[Sequence[str]], Sequence[str]]
ModelFactory = Callable[[], TextModel]

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("prompt", T.StringType()),
        T.StructField("answer", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class DraftModel:
    """Deterministic stand-in for a language model, for pipelines run without one.

    It answers with the prompt's first line and a short digest of the whole prompt, so
    answers are reproducible and differ between prompts.
    """

    def __call__(self, prompts: Sequence[str]) -> list[str]:
        out = []
        for p in prompts:
            if p is None:
                raise ValueError("prompt is NULL")
            first = p.split("\n", 1)[0]
            digest = hashlib.sha256(p.encode("utf-8")).hexdigest()[:12]
            out.append(f"Draft ({digest}): {first}")
        return out


def draft_model() -> TextModel:
    return DraftModel()


def _answer(model: TextModel, prompts: list) -> tuple[list, list]:
    try:
        answers = list(model(prompts))
        if len(answers) != len(prompts):
            raise ValueError(f"model returned {len(answers)} answers for {len(prompts)} prompts")
        return answers, [None] * len(prompts)
    except Exception:
        answers, errors = [], []
        for p in prompts:
            try:
                answers.append(list(model([p]))[0])
                errors.append(None)
            except Exception as exc:  # one failing prompt becomes one error row
                answers.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        return answers, errors


def model_apply(
    prompts: DataFrame,
    factory: ModelFactory = draft_model,
    id_col: str = "request_id",
    prompt_col: str = "prompt",
) -> DataFrame:
    """``(request_id, prompt, answer, error)`` for every prompt row; a NULL prompt is an error."""
    rows = prompts.select(F.col(id_col).alias("request_id"), F.col(prompt_col).alias("prompt"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for b in batches:
            given = b["prompt"].notna()
            b = b.assign(answer=None, error=None)
            b.loc[~given, "error"] = "no prompt"
            if given.any():
                answers, errors = _answer(model, b.loc[given, "prompt"].tolist())
                b.loc[given, "answer"], b.loc[given, "error"] = answers, errors
            yield b

    return rows.mapInPandas(run, ANSWER_SCHEMA)
