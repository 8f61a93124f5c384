"""Conversations as training windows with a token budget.

Turns are measured once; sums of their lengths decide where a window ends, so
windows begin and end between turns.  Each window opens with the
conversation's system turn and a little of the turns before it; only assistant
texts that no earlier window held are left unmasked.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY = 256

START, END = "<|im_start|>", "<|im_end|>"

WINDOW_SCHEMA = (
    "window long, first_turn long, last_turn long, n_tokens long, text string, loss array<struct<start:int,end:int>>, repeated int"
)


def escape(text: str) -> str:
    r"""Keeps texts from holding a control string: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window."""
    turns = [part.partition("\n") for part in formatted.split(START)[1:]]
    return [(_unescape_role(role), unescape(text[: -len(END) - 1])) for role, _, text in turns]


class _Windows:
    """Cuts one conversation, given turn by turn, into windows; holds one window at a time."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: tuple | None = None
        self.turns: list[tuple] = []
        self.sums = [0]
        self.repeated = self.number = self.position = 0

    def add(self, role: str, text: str, tokens: int) -> Iterator[tuple]:
        turn = (role, text, tokens, self.position)
        if len(self.turns) > self.repeated and self.sums[-1] + tokens > self.budget:
            yield self.close()
            self._reopen(tokens)
        if role == "system" and self.system is None:
            self.system = turn
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + tokens)
        self.position += 1

    def _reopen(self, coming: int) -> None:
        """Starts a window with the system turn and as many last turns as fit the history and the budget."""
        head = [self.system] if self.system else []
        room = min(self.history, self.budget - coming - sum(t[2] for t in head))
        tail = len(self.turns)
        while tail > 0 and self.sums[-1] - self.sums[tail - 1] <= room and self.turns[tail - 1] is not self.system:
            tail -= 1
        self.turns = head + self.turns[tail:]
        self.repeated = len(self.turns)
        self.sums = [0]
        for turn in self.turns:
            self.sums.append(self.sums[-1] + turn[2])

    def close(self) -> tuple:
        parts, loss, at = [], [], 0
        for i, (role, text, _, _) in enumerate(self.turns):
            head, body = f"{START}{_escape_role(role)}\n", escape(text)
            if role == "assistant" and i >= self.repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += [head, body, END, "\n"]
            at += len(head) + len(body) + len(END) + 1
        self.number += 1
        return (self.number - 1, self.turns[self.repeated][3], self.turns[-1][3], self.sums[-1], "".join(parts), loss, self.repeated)


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Formats ``conversations`` (conv_id, turn, role, text) as windows of at most ``budget`` tokens.

    Tokens are words and single marks.  A turn is never cut: one longer than
    the budget has a window of its own, above it.  Turns are taken in the order
    of ``turn``, ties by role and text, nulls first; a null role or text is
    empty, repeated rows are repeated turns, and rows with a null conv_id form
    one conversation.  Other columns are ignored.  ``text`` marks turns with
    control strings, which are escaped inside texts; ``loss`` holds the code
    point spans to learn from, ``repeated`` the number of turns at the start
    that earlier windows held.

    Conversations are spread by id and read turn by turn from a sorted
    partition, so memory follows the budget, not a conversation's length.
    """
    turns = conversations.select(
        "conv_id", "turn",
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    ).withColumn("tokens", F.regexp_count("text", F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    columns = ["conv_id", *(c.split()[0] for c in WINDOW_SCHEMA.replace("struct<start:int,end:int>", "x").split(", "))]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, windows, out = None, None, []
        for batch in batches:
            for conv_id, role, text, tokens in zip(batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["role"], batch["text"], batch["tokens"]):
                if windows is None or conv_id != current:
                    if windows is not None:
                        out.append((current, *windows.close()))
                    current, windows = conv_id, _Windows(budget, history)
                out += [(current, *w) for w in windows.add(role, text, tokens)]
            if out:
                yield pd.DataFrame(out, columns=columns)
                out = []
        if windows is not None:
            yield pd.DataFrame([(current, *windows.close())], columns=columns)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(cut, f"conv_id {kind}, {WINDOW_SCHEMA}")


def chat_digests(windows: DataFrame) -> DataFrame:
    """Reads each conversation back from its windows, as ``chat_windows`` returns them: counts and digests.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars and n_windows.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            out = []
            for row in batch.itertuples():
                if row.window == 0:
                    if held:
                        out.append(held)
                    held = [None if pd.isna(row.conv_id) else row.conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                for role, text in parse(row.text)[row.repeated :]:
                    held[1] += 1
                    held[2].update(f"{role}\n{text}\n".encode())
                for span in row.loss:
                    text = unescape(row.text[span["start"] : span["end"]])
                    held[3] += len(text)
                    held[4].update(text.encode())
                held[5] += len(row.text)
                held[6] += 1
            if out:
                yield _hexed(out)
        if held:
            yield _hexed([held])

    def _hexed(rows: list[list]) -> pd.DataFrame:
        return pd.DataFrame([[*r[:2], r[2].hexdigest(), r[3], r[4].hexdigest(), *r[5:]] for r in rows], columns=columns)

    kind = windows.schema["conv_id"].dataType.simpleString()
    return windows.mapInPandas(
        read,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long",
    )
