"""Chats as training text: ordered segments that say which text is trained on.

A message has a role and content parts: texts, images, audio and documents.  Texts stay as they
are, other parts become placeholders in the text; what they refer to, and how many tokens each
placeholder expands to, is listed beside the text in the same order.

A formatted message reads ``<turn>role<text>content</turn>``.  Texts may contain such control
strings themselves: a backslash after their ``<`` keeps them apart, and goes away on reading.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

# Tokens that a placeholder expands to: squares of 28 pixels, 25 a second, 1,000 a page.
PART_TOKENS: dict[str, Callable[[Column], Column]] = {
    "image": lambda part: F.ceil(part.width / 28) * F.ceil(part.height / 28),
    "audio": lambda part: F.ceil(part.seconds * 25),
    "document": lambda part: part.pages * 1000,
}
MEDIA = "|".join(PART_TOKENS)
CONTROL = rf"/?(?:turn|text|{MEDIA})>"


def escaped(text: Column) -> Column:
    """``text`` with a backslash in each control string, also one that the next part completes, and one
    more after each ``<`` that has a backslash already; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"<(?=\\|{CONTROL}|/?[a-z]*\z)", r"<\\")


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def only_text(text: Column) -> Column:
    """The parts of a message that is nothing but ``text``."""
    empty = F.from_json(F.lit("{}"), PART)
    return F.array(empty.withField("type", F.lit("text")).withField("text", text))


def _segment(text: Column, loss: Column | None = None, attachment: Column | None = None) -> Column:
    return F.struct(text.alias("text"), (F.lit(False) if loss is None else loss).alias("loss"),
                    (F.lit(None).cast("struct<type:string,ref:string,tokens:bigint>") if attachment is None
                     else attachment).alias("attachment"))


def _visit(part: Column, trained: Column, tokens: Mapping[str, Callable[[Column], Column]]) -> Column:
    """The segment of one content part."""
    medium = F.coalesce(part.type.isin(*tokens), F.lit(False))
    count = F.coalesce(*(F.when(part.type == kind, size(part).cast("long")) for kind, size in tokens.items()), F.lit(0))
    return _segment(
        F.when(medium, F.concat(F.lit("<"), part.type, F.lit(">"))).otherwise(escaped(part.text)),
        trained & ~medium,
        F.when(medium, F.struct(part.type.alias("type"), part.ref.alias("ref"), count.alias("tokens"))))


def format_chats(messages: DataFrame, trained_roles: Collection[str] = ("assistant",),
                 tokens: Mapping[str, Callable[[Column], Column]] = PART_TOKENS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``attachments``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART``); other columns
    are ignored.  The text of all ``segments`` joined is the formatted chat; ``loss`` marks the texts of
    ``trained_roles``, each in one segment a part.  ``attachments`` lists ``type``, ``ref`` and ``tokens`` of
    each placeholder in order; a size that is missing counts 0 tokens.

    Messages go by turn (null first), then role and parts, so that ties and repeated messages have one
    order.  A null role or text is empty, null ``parts`` are none, parts of an unknown type count as text.
    A message without a ``conv_id`` is a conversation of its own.
    """
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    role = F.coalesce("role", F.lit("")).alias("role")
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>")).cast(f"array<{PART}>").alias("parts")

    def formatted(message: Column) -> Column:
        head = F.concat(F.lit("<turn>"), escaped(message.role), F.lit("<text>"))
        trained = message.role.isin(*trained_roles)
        return F.concat(F.array(_segment(head)), F.transform(message.parts, lambda part: _visit(part, trained, tokens)),
                        F.array(_segment(F.lit("</turn>\n"))))

    return (
        messages.select("conv_id", alone.alias("alone"), F.struct("turn", role, parts).alias("message"))
        .groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("message")).alias("messages"))
        .select("conv_id", F.flatten(F.transform("messages", formatted)).alias("all"))
        .select("conv_id",
                F.transform("all", lambda s: F.struct(s.text.alias("text"), s.loss.alias("loss"))).alias("segments"),
                F.filter(F.transform("all", lambda s: s.attachment), lambda a: a.isNotNull()).alias("attachments"))
    )


def chat_text(segments: Column) -> Column:
    """The formatted chat."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def trained_text(segments: Column) -> Column:
    """What the loss mask covers, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescaped(s.text)), "")


def read_turns(text: Column) -> Column:
    """Messages of a formatted chat: ``role`` and ``parts``, each with ``type`` and ``text``.

    Texts that stood side by side come back as one, empty ones not at all."""
    placeholder = rf"<(?:{MEDIA})>"

    def part(piece: Column) -> Column:
        medium = piece.rlike(f"^{placeholder}$")
        return F.struct(F.when(medium, F.regexp_replace(piece, "[<>]", "")).otherwise("text").alias("type"),
                        F.when(~medium, unescaped(piece)).alias("text"))

    def turn(block: Column) -> Column:
        fields = F.split(block, "<text>|</turn>")
        pieces = F.filter(F.split(fields[1], f"(?={placeholder})|(?<={placeholder})"), lambda piece: piece != "")
        return F.struct(unescaped(fields[0]).alias("role"), F.transform(pieces, part).alias("parts"))

    return F.transform(F.filter(F.split(text, "<turn>"), lambda _, i: i > 0), turn)
