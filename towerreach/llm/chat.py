"""Chat formatting: every assistant turn is a training example of its own.

The context of an example is all that came before in its conversation, and
only the reply is trainable. Conversations can be very long, and writing each
context out would take space with the square of their length. So an example's
row holds its reply and the turns since the example before it; the rows before
it, in order, are the rest of its context. ``with_context`` puts it before each
reply, as a trainer reads it.

A turn is written ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break. Control strings inside a text get a backslash after their
first character, and those that already have some get one more, so that texts
can neither start nor end a turn and are restored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerreach.sources.files import fresh_dir

_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|/?SYS>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
_ROW = "part int, conv_id bigint, place bigint, example bigint, context_chars bigint, prompt string, reply string, loss_start bigint, loss_end bigint, turns bigint"
#: Turns without a reply are passed on when they have this many characters.
_MOST_CHARS = 1 << 20


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _in_order(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[list[tuple]]:
    for batch in batches:
        yield list(zip(*(batch[c].to_pylist() for c in columns)))


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    names, kinds = zip(*(c.split(" ") for c in _ROW.split(", ")))
    schema = pa.schema([(n, {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[k]) for n, k in zip(names, kinds)])
    # Where the next row starts in its conversation, as far as this task knows, and its turns so far.
    conversation, place, example, before, turns, size, out = None, 0, 0, 0, [], 0, []

    def end_row(reply: str | None = None, loss: tuple[int, int] = (0, 0)) -> None:
        nonlocal place, example, before, turns
        prompt, number = "".join(turns), len(turns) + (reply is not None)
        if number:
            out.append((part, conversation, place, example, before, prompt, reply, *loss, number))
        place, example, before, turns = place + number, example + (reply is not None), before + len(prompt) + len(reply or ""), []

    def rows() -> pa.RecordBatch:
        found = [pa.array(c, f.type) for c, f in zip(zip(*out), schema)] if out else [pa.array([], f.type) for f in schema]
        out.clear()
        return pa.RecordBatch.from_arrays(found, schema=schema)

    for batch in _in_order(batches, ("conv_id", "role", "text")):
        for conv_id, role, text in batch:
            if conv_id != conversation:
                end_row()
                conversation, place, example, before = conv_id, 0, 0, 0
            head = f"<|im_start|>{escape((role or '').replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"
            body = escape(text or "")
            size = size * bool(turns) + len(body)
            if role == "assistant":
                end_row(f"{head}{body}<|im_end|>\n", (len(head), len(head) + len(body)))
            else:
                turns.append(f"{head}{body}<|im_end|>\n")
                if size > _MOST_CHARS:
                    end_row()
        yield rows()
    end_row()
    yield rows()


def format_chat(conversations: DataFrame) -> DataFrame:
    """The examples of conversations (``conv_id``, ``turn``, ``role``, ``text``), a row for each reply.

    Returns ``conv_id``; ``place``, the number of turns in earlier rows;
    ``example``, counted from 0; ``context_chars``, the length of earlier rows;
    ``prompt``, the formatted turns since the row before; ``reply``, the
    formatted assistant turn; and ``loss_start`` and ``loss_end``, its trainable
    part in code points. Turns that no reply follows are in rows without one;
    so are some of those before a reply if they are very long or if two tasks
    share a conversation.

    Turns are ordered by ``turn``, then role and text, with nulls first; rows
    that repeat a turn are turns of their own. A null text or role is empty.
    No conversations give no rows.
    """
    spark = conversations.sparkSession
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    # Long conversations are cut into ranges of turns, so that several tasks share them.
    ordered = turns.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    path = fresh_dir(spark, "examples")
    ordered.mapInArrow(_format, _ROW).write.parquet(path)
    rows = spark.read.parquet(path)
    # What each task knows of a conversation starts after what earlier tasks had of it.
    chars = F.length("prompt") + F.coalesce(F.length("reply"), F.lit(0))
    shares = rows.groupBy("conv_id", "part").agg(F.sum("turns").alias("turns"), F.count("reply").alias("replies"), F.sum(chars).alias("chars"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = shares.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), *(F.sum(c).over(earlier).alias(f"_{c}") for c in ("turns", "replies", "chars"))).where("_turns > 0")
    joined = rows.join(before, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part")), "left")
    moved = {"place": "_turns", "example": "_replies", "context_chars": "_chars"}
    names = ("conv_id", "place", "example", "context_chars", "prompt", "reply", "loss_start", "loss_end")
    return joined.select(*((F.col(c) + F.coalesce(moved[c], F.lit(0))).alias(c) if c in moved else c for c in names))


def with_context(formatted: DataFrame) -> DataFrame:
    """The rows of ``format_chat``, with all that came before in the conversation at the start of ``prompt``.

    The result grows with the square of a conversation's length. The first
    ``context_chars`` characters of a prompt are those of earlier rows.
    """
    turns = F.concat("prompt", F.coalesce("reply", F.lit("")))
    # Stretches of a conversation bound what one task puts together; earlier stretches are joined as a whole.
    rows = formatted.withColumn("stretch", F.expr(f"context_chars div {_MOST_CHARS}"))
    before = Window.partitionBy("conv_id", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("prompt", F.concat(F.array_join(F.collect_list(turns).over(before), ""), "prompt"))
    later = rows.where("stretch > 0").select("conv_id", "stretch").distinct()
    texts = rows.select(F.col("conv_id").alias("_conv"), F.col("stretch").alias("_stretch"), F.struct("place", turns.alias("turns")).alias("_row"))
    earlier = later.join(texts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_stretch") < F.col("stretch"))).groupBy("conv_id", "stretch").agg(F.array_sort(F.collect_list("_row")).alias("_rows"))
    heads = earlier.select(F.col("conv_id").alias("_conv"), F.col("stretch").alias("_stretch"), F.array_join(F.col("_rows.turns"), "").alias("_head"))
    far = near.where("stretch > 0").join(heads, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("stretch") == F.col("_stretch")))
    return near.where("stretch = 0").select(formatted.columns).unionByName(far.withColumn("prompt", F.concat("_head", "prompt")).select(formatted.columns))


def without_context(examples: DataFrame) -> DataFrame:
    """The rows of ``with_context`` with only the turns in ``prompt`` that earlier rows do not have."""
    return examples.withColumn("prompt", F.expr("substring(prompt, int(context_chars) + 1)"))


def expand_examples(formatted: DataFrame) -> DataFrame:
    """Examples written out: ``conv_id``, ``example``, ``prompt`` with the whole context, and ``reply``."""
    return with_context(formatted).where("reply is not null").select("conv_id", "example", "prompt", "reply")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    started, state = False, None

    def result() -> tuple:
        conv_id, n, turns, chars, loss, formatted = state
        return conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), formatted

    def record(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)

    for rows in _in_order(batches, ("conv_id", "prompt", "reply", "loss_start", "loss_end")):
        out = []
        for conv_id, prompt, reply, start, end in rows:
            if not started or state[0] != conv_id:
                if started:
                    out.append(result())
                started, state = True, [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in _TURN.findall(prompt + (reply or "")):
                role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
                state[2].update(f"{role}\n{unescape(text)}\n".encode())
                state[1] += 1
            trained = unescape((reply or "")[start:end])
            state[4].update(trained.encode())
            state[3], state[5] = state[3] + len(trained), state[5] + len(prompt) + len(reply or "")
        yield record(out)
    if started:
        yield record([result()])


def digest_chat(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted examples, for each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text, line break for each turn), ``loss_chars`` and ``loss_sha256`` (of all
    text under the loss mask) and ``formatted_chars``.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(_digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
