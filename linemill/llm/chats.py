"""Chat records of several layouts as canonical turns, and turns as training text.

Chat corpora are gathered from many places, and each writes its records in its own way. The paths of a
record's nested fields, hashed, are its fingerprint. The fingerprint selects a layout, which only declares
where roles and texts stand. So every record is converted by one projection, whatever mix a table holds.

Each turn is then written as ``<turn ROLE>``, a line break, its text, a line break and ``</turn>``. Where a
text holds one of these marks itself, a backslash goes before it, so the text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b, sha256
from itertools import combinations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record holds its turns.

    With ``each``, the turns are a list there, and ``role`` and ``text`` are fields of its items. With
    ``order``, a record is a single turn with that number. Else ``fields`` names the fields that make up the
    text of each turn; those in ``optional`` may be absent."""

    each: str = ""
    role: str = ""
    text: str = ""
    order: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        """All field paths that records of this layout may have."""
        if self.each:
            return {self.each, f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"}
        return {self.order, self.role, self.text} if self.order else {name for _, names in self.fields for name in names}


LAYOUTS = (
    Layout(each="messages", role="role", text="content"),
    Layout(each="conversations", role="from", text="value"),
    Layout(order="turn", role="role", text="text"),
    Layout(fields=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), optional=("system", "input")),
    Layout(fields=(("system", ("system_prompt",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system_prompt",)),
)
#: Other names of roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
_SCHEMA = re.compile(r"`((?:[^`]|``)*)`: |(\w+): |(ARRAY|OBJECT)<|>")
_MARK = r"<turn |</turn>"
_TURN = r"(?s)^<turn ([^>]*)>\n(.*)\n</turn>\n$"


def field_paths(schema: str) -> set[str]:
    """The paths of all fields in the type of a variant: ``OBJECT<a: ARRAY<OBJECT<b: STRING>>>`` has ``a`` and ``a[].b``."""
    found, above, prefix, name = set(), [], "", ""
    for token in _SCHEMA.finditer(schema):
        quoted, plain, kind = token.groups()
        if kind:
            above.append(prefix)
            name += "[]" if kind == "ARRAY" else ""
            prefix = f"{name}." if name else ""
        elif token[0] == ">":
            prefix = above.pop()
        else:
            name = prefix + (plain or quoted.replace("``", "`"))
            found.add(name)
    return found


def fingerprint(paths: set[str]) -> int:
    """A number that stands for a set of field paths."""
    return int.from_bytes(blake2b("\n".join(sorted(paths)).encode(), digest_size=8).digest(), "little", signed=True)


def _turns(layout: Layout, absent: set[str]) -> Column:
    """The turns (position, role, text) of a record in column ``_record``."""
    get = lambda path, kind: F.try_variant_get("_record", f"$.{path}", kind)
    turn = lambda position, role, text: F.struct(position.cast("long").alias("position"), role.alias("role"), text.alias("text"))
    if layout.each:
        items = get(layout.each, f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>")
        return F.transform(items, lambda x, i: turn(i, x[layout.role], x[layout.text]))
    if layout.order:
        return F.array(turn(get(layout.order, "long"), get(layout.role, "string"), get(layout.text, "string")))
    present = [(role, [n for n in names if n not in absent]) for role, names in layout.fields]
    present = [(role, names) for role, names in present if names]
    return F.array(*(turn(F.lit(i), F.lit(role), F.concat_ws("\n\n", *(get(n, "string") for n in names))) for i, (role, names) in enumerate(present)))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row for each turn of ``records`` (conv_id, record as JSON text): conv_id, position, role and text.

    Fields that no layout names don't matter. A null text is empty, and so is a null role. A record that is null,
    no JSON, without turns or of an unknown layout gives one row with position, role and text null, so that none
    gets lost unseen. Repeated rows give repeated turns. An empty table gives an empty result.
    """
    known = set().union(*(layout.paths() for layout in layouts))

    @F.pandas_udf("long")
    def fingerprints(schemas: pd.Series) -> pd.Series:
        one = cache(lambda schema: fingerprint(field_paths(schema or "") & known))
        return schemas.map(one)

    turns = None
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for absent in map(set, combinations(layout.optional, n)):
                same = F.col("_shape") == fingerprint(layout.paths() - absent)
                own = _turns(layout, absent)
                turns = F.when(same, own) if turns is None else turns.when(same, own)
    parsed = records.select("conv_id", F.try_parse_json("record").alias("_record"))
    shaped = parsed.withColumn("_shape", fingerprints(F.schema_of_variant("_record")))
    found = shaped.select("conv_id", F.inline_outer(turns))
    name = F.coalesce("role", F.lit(""))
    named = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair)), name), name)
    is_turn = F.col("role").isNotNull() | F.col("text").isNotNull() | F.col("position").isNotNull()
    return found.select("conv_id", "position", F.when(is_turn, named).alias("role"), F.when(is_turn, F.coalesce("text", F.lit(""))).alias("text"))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)(\\*)({_MARK})", r"\\$1$2")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*)({_MARK})", "$1$2")


def format_turns(turns: DataFrame) -> DataFrame:
    """Training text of each turn: conv_id, position, formatted, loss_start and loss_end.

    The text of a conversation is that of its turns one after another. ``loss_start`` and ``loss_end`` count code
    points in ``formatted``; a model learns to write what lies between, the text of an assistant. They are null
    for other roles. Rows without a turn are left out.
    """
    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n"))
    rows = turns.where("role is not null").select("conv_id", "position", "role", head.alias("head"), _escaped(F.col("text")).alias("body"))
    learnt = F.col("role") == "assistant"
    return rows.select(
        "conv_id", "position", F.concat("head", "body", F.lit("\n</turn>\n")).alias("formatted"),
        F.when(learnt, F.length("head")).alias("loss_start"), F.when(learnt, F.length("head") + F.length("body")).alias("loss_end"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Turns as they were before ``format_turns``, the text under the loss mask, and the length of the formatted text."""
    under = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.select(
        "conv_id", "position",
        F.url_decode(F.regexp_extract("formatted", _TURN, 1)).alias("role"),
        _unescaped(F.regexp_extract("formatted", _TURN, 2)).alias("text"),
        _unescaped(under).alias("learnt"),
        F.length("formatted").alias("length"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of whole conversations: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.

    Turns come by position, null last; turns with one position by role and text. They pass in this order through
    one task for each conversation, which holds one batch of them at a time, however long the conversation is."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        own, n, chars, length, whole, learnt = (), 0, 0, 0, sha256(), sha256()
        row = lambda: [own[0], n, whole.hexdigest(), chars, learnt.hexdigest(), length]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        done = []
        for batch in batches:
            for x in batch.to_pylist():
                if own != (x["conv_id"],):
                    if own:
                        done.append(row())
                    own, n, chars, length, whole, learnt = (x["conv_id"],), 0, 0, 0, sha256(), sha256()
                n, length = n + 1, length + x["length"]
                whole.update(f"{x['role']}\n{x['text']}\n".encode())
                if x["learnt"] is not None:
                    chars += len(x["learnt"])
                    learnt.update(x["learnt"].encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)
                done = []
        if own:
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(row(), kinds, strict=True)], names)

    order = [F.asc("conv_id"), F.asc_nulls_last("position"), F.asc("role"), F.asc("text")]
    ordered = turns.withColumn("conv_id", F.col("conv_id").cast("long")).repartition("conv_id").sortWithinPartitions(*order)
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversations(records: DataFrame) -> DataFrame:
    """Format all ``records`` (conv_id, record), read the result back, and return its checksums."""
    return conversation_digests(read_turns(format_turns(canonical_turns(records))))
