"""Chat formatting: conversation records of many layouts become one training format.

A record's nested field paths are hashed; the hash selects the mapping that says where roles
and texts are. The format marks every turn, escapes its own marks inside texts so that they can
be read back exactly, and lists which characters count for the loss.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import combinations
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from contrail.llm.frames import packed

#: Layouts with a list of turns: the list, and the fields of its items that hold role and text.
LISTS = (("messages", "role", "content"), ("conversations", "from", "value"), ("turns", "speaker", "text"))
#: Layouts with a field for each turn, in order: field, role, and whether a record may lack it.
FIELDS = (
    (("system", "system", True), ("prompt", "user", False), ("response", "assistant", False)),
    (("system", "system", True), ("instruction", "user", False), ("input", "user", True), ("output", "assistant", False)),
    (("question", "user", False), ("answer", "assistant", False)),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
LEARNED_ROLE = "assistant"

Turn = tuple[str, str]


def paths_of(value: object, at: str = "") -> set[str]:
    """The nested field paths of a JSON value; items of a list share one path."""
    if isinstance(value, dict):
        return set().union(*(paths_of(v, f"{at}.{k}") for k, v in value.items()), set() if value else {at})
    if isinstance(value, list):
        return set().union({f"{at}[]"}, *(paths_of(v, f"{at}[]") for v in value)) if not value or not isinstance(value[0], dict) else set().union(*(paths_of(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def _mappings() -> dict[str, tuple]:
    """All known layouts by fingerprint, one entry for each choice of optional fields."""
    found: dict[str, tuple] = {}
    for items, role, text in LISTS:
        found[fingerprint({f".{items}[].{role}", f".{items}[].{text}"})] = (items, role, text)
        found[fingerprint({f".{items}[]"})] = (items, role, text)
    for fields in FIELDS:
        optional = [f for f in fields if f[2]]
        for missing in (set(c) for n in range(len(optional) + 1) for c in combinations(optional, n)):
            own = tuple((name, role) for name, role, may in fields if (name, role, may) not in missing)
            found[fingerprint({f".{name}" for name, _ in own})] = (own,)
    return found


MAPPINGS = _mappings()


def turns_of(record: str | None) -> list[Turn] | None:
    """The turns of a record as (role, text), or None if it is no JSON or of no known layout."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return None
    mapping = MAPPINGS.get(fingerprint(paths_of(value)))
    if mapping is None:
        return None
    if len(mapping) == 1:
        pairs = [(role, value[name]) for name, role in mapping[0]]
    else:
        items, role, text = mapping
        pairs = [(turn.get(role), turn.get(text)) for turn in value[items]]
    as_text = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False)
    return [(ROLES.get(as_text(role), as_text(role)), as_text(text)) for role, text in pairs]


def escaped(text: str) -> str:
    """No mark is left in the result: between < and | there is one more backslash than before."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def formatted(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation as one text, and the parts of it (start, end) that a model is to learn."""
    out, learn, at = [], [], 0
    for role, text in turns:
        head, body = f"<|turn {quote(role, safe='')}|>", escaped(text)
        if role == LEARNED_ROLE:
            learn.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, "<|end|>\n"]
        at += len(head) + len(body) + len(out[-1])
    return "".join(out), learn


def read_back(text: str) -> list[Turn]:
    """The turns of a formatted conversation, exactly as they were."""
    return [(unquote(role), unescaped(body)) for role, body in re.findall(r"<\|turn ([^|]*)\|>(.*?)<\|end\|>\n", text, re.DOTALL)]


def _chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: format every record."""
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        turns = [turns_of(r) for r in batch.column("record").to_pylist()]
        done = [(None, None) if t is None else formatted(t) for t in turns]
        learn = [None if m is None else [{"start": a, "end": b} for a, b in m] for _, m in done]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([t for t, _ in done], pa.string()), pa.array(learn, spans)], ["row", "formatted", "learn"])


def chats(records: DataFrame) -> DataFrame:
    """Format conversation records: every row as the struct `row`, with formatted and learn.

    `records` has the JSON text of each conversation in `record`. `learn` lists the start
    and end (in characters) of all assistant texts. Both are null for records that are
    null, no JSON, or of an unknown layout; a record without turns gives an empty text.
    """
    rows = packed(records, record="record")
    span = T.StructType().add("start", "integer").add("end", "integer")
    return rows.mapInArrow(_chats, T.StructType([rows.schema["row"]]).add("formatted", "string").add("learn", T.ArrayType(span)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: what a reader of the formatted text finds in it."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        rows = []
        for conv_id, text, learn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "learn")), strict=True):
            turns = read_back(text or "")
            loss = "".join(unescaped(text[m["start"] : m["end"]]) for m in learn or [])
            rows.append((conv_id, len(turns), digest("".join(f"{role}\n{body}\n" for role, body in turns)), len(loss), digest(loss), len(text or "")))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def chat_digests(records: DataFrame) -> DataFrame:
    """Format conversations (conv_id, record) and read them back: number of turns, and digests of turns and learned text."""
    done = chats(records.select("conv_id", "record")).select(F.col("row.c0").cast("long").alias("conv_id"), "formatted", "learn")
    return done.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
