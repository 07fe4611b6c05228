"""Conversations from many layouts, formatted for training.

Data sets keep conversations in different shapes: a list of messages, a
prompt with a response, an instruction with input and output. Each record is
JSON; the set of its nested field paths is hashed, and the hash selects a
declarative mapping to the turns of the conversation. A new layout takes a
new mapping, no code.

Turns are written as a line ``<|turn:role|>``, the text, and ``<|end|>``. Anything
in a text that could be read as a control string of this or other common
templates gets a backslash behind its first character, which reading back
removes. The loss mask marks the texts of the assistant.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]

# What may follow the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(?:\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
ESCAPE = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
TURN = re.compile(r"<\|turn:([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns.

    Either ``turns`` names a list of objects with the fields ``role`` and
    ``text``, or ``fields`` lists top-level fields with the role of each;
    neighbours of one role form one turn. ``roles`` renames roles.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[Turn, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        """The field paths of records in this layout."""
        if self.turns:
            return [f"{self.turns}[].{name}" for name in (self.role, self.text)]
        return [name for _, name in self.fields]

    def read(self, record: dict) -> list[Turn]:
        """The turns of one record."""
        if self.turns:
            return [(self.roles.get(t[self.role] or "", t[self.role] or ""), t[self.text] or "") for t in record[self.turns]]
        read: list[Turn] = []
        for role, name in self.fields:
            if read and read[-1][0] == role:
                read[-1] = (role, f"{read[-1][1]}\n{record[name] or ''}")
            else:
                read.append((role, record[name] or ""))
        return read


LAYOUTS = (
    Mapping(turns="messages", role="role", text="content"),
    Mapping(turns="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Mapping(fields=(("user", "prompt"), ("assistant", "response"))),
    Mapping(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Mapping(fields=(("user", "instruction"), ("assistant", "output"))),
    Mapping(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all fields that hold no further fields; ``[]`` stands for any element of a list."""
    if isinstance(value, dict):
        return {p for name, inner in value.items() for p in field_paths(inner, f"{at}.{name}" if at else name)}
    if isinstance(value, list):
        return {p for inner in value for p in field_paths(inner, f"{at}[]")} or {f"{at}[]"}
    return {at}


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths."""
    return blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


def escape(text: str) -> str:
    """``text`` without anything that reads as a control string."""
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return UNESCAPE.sub(r"\1\2", text)


def write_turns(turns: list[Turn]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and the spans (in characters) that count for the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body, tail = f"<|turn:{role.replace('|', '')}|>\n", escape(text), "<|end|>\n"
        if role == LEARNED_ROLE:
            spans.append({"begin": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, tail]
        at += len(head) + len(body) + len(tail)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation."""
    return [(role, unescape(text)) for role, text in TURN.findall(formatted)]


def format_record(record: str | None, mappings: dict[str, Mapping]) -> dict:
    """One formatted record, or its problem."""
    try:
        parsed = json.loads(record or "null")
    except ValueError:
        return {"problem": "not JSON"}
    if not isinstance(parsed, dict):
        return {"problem": "not an object"}
    layout = fingerprint(field_paths(parsed))
    if layout not in mappings:
        return {"layout": layout, "problem": "unknown layout"}
    try:
        formatted, spans = write_turns(mappings[layout].read(parsed))
    except (AttributeError, TypeError):
        return {"layout": layout, "problem": "fields that aren't text"}
    return {"layout": layout, "formatted": formatted, "loss_spans": spans}


def format_conversations(record: Column, layouts: tuple[Mapping, ...] = LAYOUTS) -> Column:
    """Formats conversations held as JSON objects.

    The result has ``layout`` (fingerprint), ``formatted``, ``loss_spans``
    and ``problem``. Records that are NULL, no JSON object or of unknown
    layout have a problem and no text.
    """
    mappings = {fingerprint(m.paths()): m for m in layouts}

    @F.pandas_udf("layout string, formatted string, loss_spans array<struct<begin:int,end:int>>, problem string")
    def formatted(records: pd.Series) -> pd.DataFrame:
        none = dict.fromkeys(["layout", "formatted", "loss_spans", "problem"])
        return pd.DataFrame([none | format_record(r, mappings) for r in records], columns=list(none), dtype=object)

    return formatted(record)


def read_back(formatted: Column, loss_spans: Column) -> Column:
    """Turns (``role``, ``text``) and ``loss_texts`` of formatted conversations, without escapes."""

    @F.pandas_udf("turns array<struct<role:string,text:string>>, loss_texts array<string>")
    def turns(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": [[{"role": r, "text": t} for r, t in read_turns(f or "")] for f in texts],
            "loss_texts": [
                [unescape(f[s["begin"] : s["end"]]) for s in (() if found is None else found)]
                for f, found in zip(texts, spans)
            ],
        })

    return turns(formatted, loss_spans)


def gather_turns(rows: DataFrame) -> DataFrame:
    """Conversations (``conv_id``, ``turns``) from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are in order of ``turn``, NULL first, then of role and text; a NULL
    role or text counts as empty, and repeated rows stay.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
