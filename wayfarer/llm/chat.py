"""Format conversations for training, with a mask over what the model should learn.

A whole conversation is rendered and encoded once, with the place of every token
in the text.  The turns' places in the text are known too, both in ascending
order, so a binary search finds the tokens of each assistant turn.

The template puts the tokenizer's own end-of-text mark around every role and
text.  The tokenizer never joins characters across it, so a turn begins and ends
with a token.  Where a text holds the start of a mark itself, a backslash breaks
it up; reading takes it out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfarer.llm.storage import stored
from wayfarer.llm.tokens import tokenizer_file

MARK = "<|endoftext|>"
LEARNED_ROLE = "assistant"
#: Characters of conversations encoded at once.
BATCH_CHARS = 1_000_000


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.token_to_id(MARK) is None or len(tokenizer.encode(MARK, add_special_tokens=False).ids) != 1:
        raise ValueError(f"{path} has no token {MARK}")
    return tokenizer


def escape(text: str) -> str:
    """Break up what could start a mark: one backslash more between < and |."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where the texts of assistant turns stand in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{MARK}{escape(role)}{MARK}", escape(text)
        at += len(head)
        if role == LEARNED_ROLE:
            spans.append((at, at + len(body)))
        at += len(body)
        parts += [head, body]
    return "".join([*parts, MARK]), spans


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    parts = [unescape(p) for p in formatted.split(MARK)[1:-1]]
    return list(zip(parts[::2], parts[1::2]))


def learned_tokens(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the spans; both are in ascending order."""
    mask = np.zeros(len(offsets), bool)
    if spans:
        begin, end = np.array(offsets, np.int64).reshape(-1, 2).T
        first, last = np.array(spans, np.int64).T
        for a, b, filled in zip(np.searchsorted(end, first, "right"), np.searchsorted(begin, last, "left"), last > first):
            mask[a:b] |= filled
    return mask


def format_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row for each conversation: `conv_id`, `formatted`, `token_ids` and `loss_mask` (true: learn this token).

    `turns` has conv_id, turn, role and text.  Turns follow their number, equal
    numbers (and repeated rows) by role and text; null numbers come first.  A null
    role or text is empty.  Turns without a conversation id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    kind = dict(turns.dtypes)["conv_id"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer or tokenizer_file())
        for batch in batches:
            rows, chars = [], 0
            for i in range(batch.num_rows):
                text, spans = render([(t["role"], t["text"]) for t in batch.column("turns")[i].as_py()])
                rows.append((i, text, spans))
                chars += len(text)
                if chars >= BATCH_CHARS or i == batch.num_rows - 1:
                    found = words.encode_batch([r[1] for r in rows], add_special_tokens=False)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("conv_id").take(pa.array([r[0] for r in rows])), pa.array([r[1] for r in rows]),
                         pa.array([e.ids for e in found], pa.list_(pa.int32())),
                         pa.array([learned_tokens(e.offsets, r[2]) for e, r in zip(found, rows)], pa.list_(pa.bool_()))],
                        names=["conv_id", "formatted", "token_ids", "loss_mask"])
                    rows, chars = [], 0

    return whole.mapInArrow(encode, f"conv_id {kind}, formatted string, token_ids array<int>, loss_mask array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What formatted conversations hold: their turns, and the text that the masked tokens stand for.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for
    each turn), loss_chars, loss_sha256, formatted_chars.
    """
    kind = dict(formatted.dtypes)["conv_id"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer or tokenizer_file())
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text, ids, mask in zip(*(batch.column(c).to_pylist() for c in ("formatted", "token_ids", "loss_mask"))):
                turns, edges = turns_of(text), np.flatnonzero(np.diff(np.concatenate([[0], np.array(mask, np.int8), [0]])))
                learned = "".join(unescape(words.decode(ids[a:b], skip_special_tokens=False)) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()))
                rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned), len(text)))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations, store them, and report what the stored rows hold."""
    return read_conversations(stored(format_conversations(turns), "conversations"))
