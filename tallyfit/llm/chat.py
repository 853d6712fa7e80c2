"""Chat formatting with typed content parts.

A turn's content is a list of parts: text, or an image, a sound or a document
that is kept elsewhere. A visitor walks over the parts in order and writes text as it
is and every attachment as a placeholder; it notes what each placeholder stands
for and how many tokens the model puts in its place.

A conversation becomes ``<|im_start|>role<|im_sep|>content<|im_end|>`` per turn.
A ``<|`` inside a text would read as a control string, so a backslash is put
between the two characters (one more where there are some), which
:func:`unescape` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENTS = ("image", "audio", "document")
PATCH = 28  # image pixels per token along each side
TOKENS_PER_SECOND, TOKENS_PER_PAGE = 25, 256  # of sounds and documents


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A content list with one text part."""
    nothing = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("type"), text.cast("string").alias("text"),
                            *(F.lit(None).cast(kind).alias(name) for name, kind in nothing.items())))


def token_count(part: Column) -> Column:
    """Tokens that take the place of an attachment; 1 where its size is not known."""
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    count = (F.when(part["type"] == "image", patches).when(part["type"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND))
             .when(part["type"] == "document", part["pages"] * TOKENS_PER_PAGE))
    return F.greatest(F.coalesce(count, F.lit(1)), F.lit(1)).cast("long")


def flatten_parts(parts: Column) -> Column:
    """Visit the parts of a content list: a struct of ``content`` and ``attachments`` (``type, ref, tokens``, in order).

    Texts that follow each other are joined before they are escaped, so two harmless
    halves cannot form a control string. A null part or text is empty. A part of an
    unknown type becomes the placeholder ``<|attachment|>``, so no type can form a control string."""
    def visit(seen: Column, part: Column) -> Column:
        kind = F.coalesce(part["type"], F.lit("text"))
        kind = F.when(kind.isin("text", *ATTACHMENTS), kind).otherwise("attachment")
        mark = F.concat(F.lit("<|"), kind, F.lit("|>"))
        return F.when(kind == "text", F.struct(seen["done"].alias("done"), F.concat(seen["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))
                      ).otherwise(F.struct(F.concat(seen["done"], escape(seen["open"]), mark).alias("done"), F.lit("").alias("open")))

    content = F.aggregate(F.coalesce(parts, F.array().cast(f"array<{PART}>")), F.struct(F.lit("").alias("done"), F.lit("").alias("open")),
                          visit, lambda seen: F.concat(seen["done"], escape(seen["open"])))
    others = F.filter(parts, lambda p: p["type"] != "text")
    attachments = F.transform(others, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), token_count(p).alias("tokens")))
    return F.struct(content.alias("content"), F.coalesce(attachments, F.array().cast("array<struct<type: string, ref: string, tokens: bigint>>")).alias("attachments"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation from ``conv_id, turn, role, parts``.

    ``formatted``: all turns in order; ``loss_spans``: where the assistant's contents
    stand in it (``start`` from 0 and ``length``, in characters); ``attachments`` in
    the order of their placeholders; ``expanded_tokens``: tokens that all
    placeholders stand for. Turns with equal numbers are ordered by role and content, and
    repeated rows are turns of their own. A null role is empty, and a null conv_id is a
    conversation. An empty table gives no rows."""
    flat = turns.select("conv_id", "turn", escape(F.coalesce("role", F.lit(""))).alias("role"), flatten_parts(F.col("parts")).alias("flat"))
    flat = flat.select("conv_id", F.struct("turn", "role", "flat.content", "flat.attachments").alias("turn"))
    grouped = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def head(turn: Column) -> Column:
        return F.concat(F.lit(START), turn["role"], F.lit(SEPARATOR))

    def place(seen: Column, turn: Column) -> Column:
        start, length = seen["at"] + F.length(head(turn)), F.length(turn["content"])
        span = F.array(F.struct(start.cast("int").alias("start"), length.cast("int").alias("length")))
        return F.struct((start + length + len(END)).cast("int").alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    attachments = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    return grouped.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["content"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", none, place, lambda seen: seen["spans"]).alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text`` with texts unescaped."""
    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|im_sep\|>", 2)
        text = F.get(halves, F.lit(1))
        return F.struct(unescape(F.get(halves, F.lit(0))).alias("role"),
                        unescape(F.substring(text, F.lit(1), F.length(text) - len(END))).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def training_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts (``conv_id, turn, role, text``), read them back, and return digests of what was read."""
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
