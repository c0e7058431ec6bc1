"""Mapping specs: the JSON rule grammar, its validation and typed rules.

A spec is a JSON array with one object per output column. Six keys are read
and any other is ignored:

``existing_col_name``  source column, exact header name (required)
``new_col_name``       output name (default: the source name)
``new_data_type``      target type (default: the text passes unchanged)
``size``               length of ``varchar``/``char``, digits of ``decimal``
``precision``          digits after the point of a ``decimal`` (its scale)
``fmt``                date-time pattern of a ``date`` or ``timestamp``

Rules dispatch on key names, never on how many keys a rule has, and names
are literal: a rule never becomes SQL text, so a backtick or a comma in a
name is harmless. Validation runs on the driver, before any data job, and
reports the first problem with the rule's 1-based index.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from typing import Any, Iterable

# Target types a rule may name; ``integer`` and ``int`` are the same type.
KNOWN_TYPES = (
    "string", "varchar", "char", "integer", "int", "tinyint", "smallint", "bigint",
    "float", "double", "boolean", "decimal", "date", "timestamp",
)
SIZED_TYPES = ("varchar", "char", "decimal")
PATTERN_TYPES = ("date", "timestamp")

# Week-based pattern letters, which Spark's datetime parser refuses.
WEEK_LETTERS = "Ywuec"
# Pattern letters Spark's datetime formatter understands otherwise.
PATTERN_LETTERS = "GyDMLdQqEFahKkHmsSVzOXxZ"

MAX_DECIMAL_DIGITS = 38

RULE_KEYS = ("existing_col_name", "new_col_name", "new_data_type", "size", "precision", "fmt")


class SpecError(ValueError):
    """A mapping spec that breaks the grammar; ``index`` is the 1-based rule."""

    def __init__(self, message: str, index: int | None = None):
        self.index = index
        self.reason = message
        super().__init__(message if index is None else f"rule {index}: {message}")


@dataclass(frozen=True)
class Rule:
    """One validated mapping rule."""

    source: str
    name: str
    data_type: str | None = None
    size: int | None = None
    scale: int | None = None
    fmt: str | None = None

    @property
    def decimal_digits(self) -> tuple[int, int]:
        """(precision, scale) of a ``decimal`` rule, Spark's defaults filled in."""
        return (self.size if self.size is not None else 10, self.scale or 0)


def _whole_number(value: Any) -> int | None:
    """A JSON integer or a string of ASCII digits, else None."""
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, str) and re.fullmatch(r"[0-9]+", value):
        return int(value)
    return None


def _pattern_problem(fmt: str) -> str | None:
    """Why a date-time pattern cannot be used, or None."""
    if fmt == "":
        return "fmt is empty"
    letters = re.sub(r"'[^']*'", "", fmt)
    week = sorted({ch for ch in letters if ch in WEEK_LETTERS})
    if week:
        return f"fmt {fmt!r} uses week-based letters {''.join(week)}"
    unknown = sorted({ch for ch in letters if ch.isascii() and ch.isalpha() and ch not in PATTERN_LETTERS})
    if unknown:
        return f"fmt {fmt!r} uses unknown pattern letters {''.join(unknown)}"
    return None


def _parse_rule(obj: Any, index: int, columns: set[str] | None) -> Rule:
    if not isinstance(obj, dict):
        raise SpecError("a rule must be a JSON object", index)
    get = obj.get  # a JSON null counts as an absent key
    source = get("existing_col_name")
    if not isinstance(source, str) or source == "":
        raise SpecError("existing_col_name is missing or not a text", index)
    if columns is not None and source not in columns:
        raise SpecError(f"source column {source!r} is not in the header", index)
    name = get("new_col_name")
    if name is None:
        name = source
    elif not isinstance(name, str) or name == "":
        raise SpecError("new_col_name must be a non-empty text", index)
    data_type = get("new_data_type")
    if data_type is not None:
        if not isinstance(data_type, str) or data_type.strip().lower() not in KNOWN_TYPES:
            raise SpecError(f"unknown new_data_type {data_type!r}", index)
        data_type = data_type.strip().lower()
        if data_type == "int":
            data_type = "integer"
    size = scale = None
    if get("size") is not None:
        size = _whole_number(get("size"))
        if size is None or size < 1:
            raise SpecError(f"size {get('size')!r} is not a whole number of at least 1", index)
        if data_type not in SIZED_TYPES:
            raise SpecError(f"size is only allowed for {', '.join(SIZED_TYPES)}", index)
        if data_type == "decimal" and size > MAX_DECIMAL_DIGITS:
            raise SpecError(f"decimal size {size} exceeds {MAX_DECIMAL_DIGITS}", index)
    if get("precision") is not None:
        if data_type != "decimal" or size is None:
            raise SpecError("precision needs new_data_type decimal and a size", index)
        scale = _whole_number(get("precision"))
        if scale is None or not 0 <= scale <= size:
            raise SpecError(f"precision {get('precision')!r} is not between 0 and size {size}", index)
    fmt = get("fmt")
    if fmt is not None:
        if data_type not in PATTERN_TYPES:
            raise SpecError("fmt is only allowed for date and timestamp", index)
        if not isinstance(fmt, str):
            raise SpecError("fmt must be a text", index)
        problem = _pattern_problem(fmt)
        if problem:
            raise SpecError(problem, index)
    return Rule(source=source, name=name, data_type=data_type, size=size, scale=scale, fmt=fmt)


def parse_spec(spec: str | list, columns: Iterable[str] | None = None) -> list[Rule]:
    """Parse and validate a spec (JSON text or an already decoded list).

    ``columns`` is the source header; when given, every rule must name one
    of its columns exactly. Raises :class:`SpecError` on the first problem.
    """
    if isinstance(spec, str):
        try:
            decoded = json.loads(spec)
        except json.JSONDecodeError as exc:
            raise SpecError(f"not valid JSON: {exc.msg} at character {exc.pos}") from None
    else:
        decoded = spec
    if not isinstance(decoded, list):
        raise SpecError("a spec must be a JSON array of rules")
    if not decoded:
        raise SpecError("a spec must hold at least one rule")
    header = set(columns) if columns is not None else None
    rules = [_parse_rule(obj, i + 1, header) for i, obj in enumerate(decoded)]
    seen: dict[str, int] = {}
    for i, rule in enumerate(rules, start=1):
        key = rule.name.lower()
        if key in seen:
            raise SpecError(f"output name {rule.name!r} repeats rule {seen[key]} ignoring case", i)
        seen[key] = i
    return rules


def check_spec(spec: str | list, columns: Iterable[str] | None = None) -> tuple[list[Rule] | None, str | None]:
    """(rules, None) for a valid spec, else (None, the first problem)."""
    try:
        return parse_spec(spec, columns), None
    except SpecError as exc:
        return None, str(exc)


def rule_to_json(rule: dict) -> str:
    """Compact JSON of a rule dict, keys in the grammar's order."""
    ordered = {k: rule[k] for k in RULE_KEYS if k in rule}
    return json.dumps(ordered, ensure_ascii=False, separators=(",", ":"))
