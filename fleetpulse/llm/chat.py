"""Chat formatting: turns with typed content parts as one marked-up string.

    <|turn|>user<|text|>What is this?<|image|><|end|><|turn|>assistant<|text|>...<|end|>

Texts and roles are escaped so that no marker can occur in them: a backslash is
doubled, and one stands between `<` and `|`. Everything runs as DataFrame
expressions; a conversation, being one output row, is put together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
#: Pixels of an image patch, tokens of an image of unknown size, of a second of
#: audio and of a document page.
PATCH, IMAGE_TOKENS, AUDIO_TOKENS, PAGE_TOKENS = 14, 256, 25, 512


def escape(text: Column) -> Column:
    """The text without control strings, also where the text before it ends in `<`."""
    marked = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))
    return F.when(marked.startswith("|"), F.concat(F.lit("\\"), marked)).otherwise(marked)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text: Column) -> Column:
    """The parts of a message that is plain text."""
    empty = [F.lit(None).alias(name) for name in ("ref", "width", "height", "seconds", "pages")]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *empty)).cast(f"array<{PART}>")


def expanded_tokens(part: Column) -> Column:
    """Tokens that take the place of an attachment's placeholder in the model's input."""
    patches = F.ceil(part["width"] / PATCH) * F.ceil(part["height"] / PATCH)
    return (F.when(part["kind"] == "image", F.coalesce(patches, F.lit(IMAGE_TOKENS)))
            .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS))
            .when(part["kind"] == "document", F.coalesce(part["pages"], F.lit(1)) * PAGE_TOKENS)
            .otherwise(0).cast("long"))


def visit(part: Column) -> Column:
    """What a part adds to the string."""
    return (F.when(part["kind"].isin("image", "audio", "document"), F.concat(F.lit("<|"), part["kind"], F.lit("|>")))
            .otherwise(escape(part["text"])))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conv_id: formatted, loss_spans and attachments.

    `messages` has conv_id, turn, role and parts (an array of `PART`); other columns
    are ignored. loss_spans are (start, size) in UTF-8 bytes of what assistants
    say. attachments are in the order of their placeholders: (place, kind, ref,
    tokens). Turns are in order of turn, then role and content, null first;
    repeated rows are turns of their own. Null parts, texts and roles count as
    empty; parts of an unknown kind count as text.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turns = messages.select(
        "conv_id", "turn", "role", head.alias("head"),
        F.array_join(F.transform(parts, visit), "").alias("body"),
        F.transform(F.filter(parts, lambda p: p["kind"].isin("image", "audio", "document")),
                    lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), expanded_tokens(p).alias("tokens"))).alias("files"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct(F.coalesce("turn", F.lit(-1 << 63)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                 "body", "head", "files"))).alias("turns"))
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,size:long>>").alias("spans")),
        lambda so_far, turn: F.struct(
            (so_far["at"] + F.octet_length(turn["head"]) + F.octet_length(turn["body"]) + len(END)).alias("at"),
            F.when(turn["role"] == "assistant", F.concat(so_far["spans"], F.array(F.struct(
                (so_far["at"] + F.octet_length(turn["head"])).alias("start"),
                F.octet_length(turn["body"]).cast("long").alias("size"))))).otherwise(so_far["spans"]).alias("spans")),
        lambda done: done["spans"])
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        spans.alias("loss_spans"),
        F.transform(F.flatten(F.transform("turns", lambda t: t["files"])),
                    lambda f, i: F.struct(i.alias("place"), f["kind"].alias("kind"), f["ref"].alias("ref"), f["tokens"].alias("tokens"))).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted conversation; placeholders stay in the text."""
    turns = F.split(formatted, r"\Q" + END + r"\E", -1)
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda turn: F.struct(
        unescape(F.substr(F.substring_index(turn, TEXT, 1), F.lit(len(TURN) + 1))).alias("role"),
        unescape(F.substring_index(turn, TEXT, -1)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    data = formatted.cast("binary")
    return F.array_join(F.transform(loss_spans, lambda span: unescape(
        F.substring(data, span["start"].cast("int") + 1, span["size"].cast("int")).cast("string"))), "")


def digests(conversations: DataFrame) -> DataFrame:
    """Sizes and checksums of formatted conversations, from what can be read back of them."""
    read = conversations.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                                read_turns(F.col("formatted")).alias("turns"),
                                learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
