"""Chat formatting with any template, and the exact place of every turn in its output.

A template is a function from a list of (role, text) turns to one string. It is treated as a black
box: successive prefixes of a conversation are rendered, and what a turn adds to the output before it
is its span. Two renderings of the turn with different probe texts show where in the span its text
stands. A template whose longer output does not begin with the shorter one rewrites history; the turn
it happens at is reported, as no loss mask can be right for it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import ensure_importable
from ledgerline.sources.tables import read_table

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]
Located = tuple[str, list[tuple[int, int, int, int]], int | None]

# An even number, so that roles that take turns still do.
RECENT_TURNS = 4

# Strings that models commonly read as control tokens.
CONTROLS = ("</s>", "<s>", "[/INST]", "[INST]", "<</SYS>>", "<<SYS>>", "<|im_start|>", "<|im_end|>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Double backslashes and break every control string with one, until none is left."""
    text = text.replace("\\", "\\\\")
    # All control strings begin with one of two characters, which most texts lack.
    while ("<" in text or "[" in text) and _CONTROL.search(text):
        text = _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)
    return text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def tagged_turns(turns: list[Turn]) -> str:
    """The default template: ``<s>role``, a line feed, the escaped text, ``</s>``, for each turn."""
    return "".join(f"<s>{escape(role).replace(chr(10), chr(92) + chr(10))}\n{escape(text)}</s>" for role, text in turns)


# A template may declare that a turn's output never depends on how many turns there are, and never changes earlier output.
tagged_turns.appends = True


def _shared(a: str, b: str) -> int:
    """Length of the common beginning. Blocks are compared as a whole, and halved where they differ."""
    at, block, end = 0, 1 << 16, min(len(a), len(b))
    while block:
        if at + block <= end and a[at : at + block] == b[at : at + block]:
            at += block
        else:
            block //= 2
    return at


def _text_place(context: list[Turn], role: str, template: Template) -> tuple[int, int]:
    """Start of the last turn's text in its output, and the number of characters behind it."""
    one, other = (template([*context, (role, probe)]) for probe in ("a", "b"))
    start = _shared(one, other)
    return start, len(one) - start - 1


def _locate_by_prefixes(turns: list[Turn], template: Template) -> Located:
    before, spans, rewritten = template([]), [], None
    for k, (role, _) in enumerate(turns):
        after = template(turns[: k + 1])
        if not after.startswith(before) and rewritten is None:
            rewritten = k
        start, tail = _text_place(turns[:k], role, template)
        spans.append((_shared(before, after), len(after), start, len(after) - tail))
        before = after
    return before, spans, rewritten


def _locate_by_recent_turns(turns: list[Turn], template: Template, recent: int) -> Located | None:
    """As ``_locate_by_prefixes``, but prefixes start up to ``2 * recent`` turns back. None if the parts
    found do not make up the output of the whole conversation."""
    parts, spans, at, first, before = [], [], 0, 0, template([])
    for k, turn in enumerate(turns):
        if k - first == 2 * recent:
            first += recent
            before = template(turns[first:k])
        after = template(turns[first : k + 1])
        if not after.startswith(before):
            return None
        start, tail = _text_place(turns[first:k], turn[0], template)
        shift = at - len(before)
        # What the template writes before any turn belongs to no span.
        if k == 0:
            parts.append(before)
            shift = 0
        parts.append(after[len(before) :])
        at = shift + len(after)
        spans.append((shift + len(before), at, shift + start, at - tail))
        before = after
    whole = template(turns)
    return (whole, spans, None) if "".join(parts) == whole else None


def locate(turns: list[Turn], template: Template, recent: int = RECENT_TURNS) -> Located:
    """Render a conversation turn by turn.

    Returns the output; per turn the start and end of its span and of its text; and the first turn
    that changed earlier output, or None. Full prefixes are rendered, but for templates that declare
    ``appends``: in conversations of over ``2 * recent`` turns, these are given the latest turns only, so that
    the cost follows the length, and the parts are checked against the whole output.
    """
    if len(turns) > 2 * recent and getattr(template, "appends", False):
        try:
            found = _locate_by_recent_turns(turns, template, recent)
        except Exception:  # templates raise errors of any kind for turns they cannot follow on
            found = None
        if found:
            return found
    return _locate_by_prefixes(turns, template)


FORMATTED = (
    "conv_id long, formatted string, rewritten_at int, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>"
)
_TURNS = pa.list_(
    pa.struct(
        [("role", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("text_start", pa.int32()), ("text_end", pa.int32()), ("loss", pa.bool_())]
    )
)


def format_conversations(conversations: DataFrame, template: Template = tagged_turns, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, rewritten_at and turns (spans in characters).

    ``conversations`` has conv_id, turn, role and text. Rows are ordered by turn, NULL first, ties by
    role and text; repeated rows are repeated turns. A NULL role or text counts as empty, and rows
    without conv_id form one conversation. ``loss`` marks turns of ``trained_role``. Conversations are
    rendered whole, so a task holds one at a time. The cost grows with the square of
    its turns, or with its length for templates that declare ``appends``.
    """
    ensure_importable(conversations.sparkSession)
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
    whole = whole.select(F.col("conv_id").cast("long"), F.col("rows.role").alias("roles"), F.col("rows.text").alias("texts"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                some, out = batch.slice(i, 256), []
                for roles, texts in zip(some["roles"], some["texts"], strict=True):
                    turns = list(zip(roles.as_py(), texts.as_py(), strict=True))
                    text, spans, rewritten = locate(turns, template)
                    marks = [(role, *span, role == trained_role) for (role, _), span in zip(turns, spans, strict=True)]
                    out.append((text, rewritten, [dict(zip(("role", "start", "end", "text_start", "text_end", "loss"), m, strict=True)) for m in marks]))
                columns = [pa.array([o[k] for o in out], t) for k, t in enumerate((pa.string(), pa.int32(), _TURNS))]
                yield pa.RecordBatch.from_arrays([some["conv_id"], *columns], ["conv_id", "formatted", "rewritten_at", "turns"])

    return whole.mapInArrow(render, FORMATTED)


# Text between escapes and angle brackets is taken in runs.
_TURN = re.compile(r"<s>((?:\\.|[^\\\n])*)\n([^\\<]*(?:(?:\\.|<(?!/s>))[^\\<]*)*)</s>", re.DOTALL)


def read_back(formatted: str) -> list[Turn]:
    """The turns of an output of ``tagged_turns``."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def digests(formatted: DataFrame) -> DataFrame:
    """Check sums read back from formatted text: all turns, and the text under the loss mask."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, turns in zip(batch["formatted"], batch["turns"], strict=True):
                text = text.as_py()
                back = read_back(text)
                marks = (turns.values.field(name).to_pylist() for name in ("text_start", "text_end", "loss"))
                loss = "".join(unescape(text[start:end]) for start, end, counts in zip(*marks, strict=True) if counts)
                whole = "".join(f"{role}\n{said}\n" for role, said in back)
                sums = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, loss)]
                rows.append((len(back), sums[0], len(loss), sums[1], len(text)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(digest, schema)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations with the default template and return what can be read back."""
    return digests(format_conversations(conversations))
