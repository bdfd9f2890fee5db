"""Paths into survey response documents.

A response is ``{id, session_id, status, date_submitted, survey_data}`` where
``survey_data`` maps question ids to ``{question, answer, options,
subquestions}``. Question ids are numeric text, so paths use bracket keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.functions._col import col_of
from rosterflow.functions.text import strip_ws


def question_path(q: str, sub: str | None = None) -> str:
    path = f"$.survey_data['{q}']"
    if sub is not None:
        path += f".subquestions['{sub}']"
    return path


def answer(doc, spec: str) -> Column:
    """Answer text of ``"q"`` or ``"q/sub"`` (e.g. ``"4/5"``); NULL when missing."""
    q, _, sub = spec.partition("/")
    return F.try_variant_get(col_of(doc), question_path(q, sub or None) + ".answer", "string")


def clean_answer(doc, spec: str) -> Column:
    """:func:`answer` with surrounding Unicode white space removed."""
    return strip_ws(answer(doc, spec))


def option_field(doc, spec: str, option: str, field: str) -> Column:
    """``field`` of option ``option`` of question ``spec``, as text."""
    q, _, sub = spec.partition("/")
    path = question_path(q, sub or None) + f".options['{option}'].{field}"
    return F.try_variant_get(col_of(doc), path, "string")


def option_has(doc, spec: str, option: str, field: str) -> Column:
    """True when option ``option`` of ``spec`` carries the key ``field`` (even a JSON null)."""
    q, _, sub = spec.partition("/")
    path = question_path(q, sub or None) + f".options['{option}'].{field}"
    return F.try_variant_get(col_of(doc), path, "variant").isNotNull()


def question_text(doc, q: str) -> Column:
    """The ``question`` text of question ``q``."""
    return F.try_variant_get(col_of(doc), question_path(q) + ".question", "string")


def envelope(doc, field: str, type_: str = "string") -> Column:
    """A top-level response field such as ``id`` or ``session_id``."""
    return F.try_variant_get(col_of(doc), f"$.{field}", type_)
