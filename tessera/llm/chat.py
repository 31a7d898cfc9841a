"""Formatting conversations as training examples, one for each reply.

Every assistant turn becomes an example of its own: the text of all turns up to and including
it, of which only the reply is trained on. What follows the last reply forms one more example
without a trained part, so no turn is lost and a conversation can be read back from its examples.

The template's marks and further control strings can stand in what people wrote. There, a
backslash after the first character breaks them, and one is added where backslashes already
stand in that place; ``unescaped`` takes one away, so every text comes back exactly.

Turns are ordered by their number, null first, then by role and text; a null role or text is
an empty one, repeated rows are turns of their own, and rows without a conversation id form one conversation.
An example holds its whole context, so a conversation has to fit into a row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``begin`` role ``middle`` text ``end``. ``others`` are escaped in texts as well.

    The first character of a mark or control string may not occur again in any of them.
    """

    begin: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]")

    def _broken(self, backslash: str) -> str:
        controls = (self.begin, self.middle, self.end, *self.others)
        firsts = sorted({c[0] for c in controls})
        if any(f in c[1:] for c in controls for f in firsts):
            raise ValueError("control strings may not contain one another's first character")
        rests = {f: "|".join(re.escape(c[1:]) for c in controls if c[0] == f) for f in firsts}
        return "|".join(rf"(?<={re.escape(f)}){backslash}(?=\\*(?:{r}))" for f, r in rests.items())

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._broken(""), r"\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._broken(r"\\"), "")


def reply_examples(rows: DataFrame, template: Template = Template(), trained: str = "assistant", conversation: str = "conv_id",
                   turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Conversation id, ``example`` (from 1), ``text``, and ``loss_start`` and ``loss_end``: the characters to train on.

    ``is_last`` marks the example that holds the whole conversation.
    """
    empty = F.lit("")
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))
    whole = rows.groupBy(F.col(conversation).alias("id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(template.begin), template.escaped(t["role"]), F.lit(template.middle),
                                                      template.escaped(t["text"]), F.lit(template.end)))
    count = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), count), lambda n: (n == count) | (F.get("turns", n - 1)["role"] == trained))
    each = whole.select("id", "turns", written.alias("written"), F.posexplode(ends).alias("example", "n"))
    reply = F.get("turns", F.col("n") - 1)
    each = each.select("id", (F.col("example") + 1).alias("example"), F.array_join(F.slice("written", F.lit(1), F.col("n")), "").alias("text"),
                       (F.col("n") == count).alias("is_last"), F.when(reply["role"] == trained, F.length(template.escaped(reply["text"]))).alias("size"))
    loss_end = F.length("text") - len(template.end)
    return each.select(F.col("id").alias(conversation), "example", "text", (loss_end - F.col("size")).alias("loss_start"),
                       F.when(F.col("size").isNotNull(), loss_end).alias("loss_end"), "is_last")


def turns_of(text: Column, template: Template = Template()) -> Column:
    """The turns written in an example, as an array of (role, text)."""
    parts = F.split(text, re.escape(template.end))

    def read(part: Column) -> Column:
        role = F.substring_index(F.substr(part, F.lit(len(template.begin) + 1)), template.middle, 1)
        said = F.substr(part, F.length(role) + len(template.begin + template.middle) + 1)
        return F.struct(template.unescaped(role).alias("role"), template.unescaped(said).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), read)


def conversation_digests(examples: DataFrame, template: Template = Template(), conversation: str = "conv_id") -> DataFrame:
    """What a conversation's examples hold, read back from their text: its turns, and all that is trained on, in order."""
    reply = template.unescaped(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    turns = F.when(F.col("is_last"), turns_of(F.col("text"), template))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = (examples.select(F.col(conversation).alias("id"), "example", reply.alias("reply"), turns.alias("turns"), F.length("text").cast("long").alias("size"))
            .select("id", F.struct("example", "reply").alias("reply"), F.size("turns").alias("n"), F.sha2(said, 256).alias("turns_sha256"), "size"))
    replies = F.array_join(F.transform(F.sort_array(F.collect_list("reply")), lambda r: F.coalesce(r["reply"], F.lit(""))), "")
    whole = read.groupBy("id").agg(F.max("n").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), replies.alias("replies"),
                                   F.sum("size").alias("formatted_chars"))
    return whole.select(F.col("id").alias(conversation), "n_turns", "turns_sha256", F.length("replies").cast("long").alias("loss_chars"),
                        F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars")
