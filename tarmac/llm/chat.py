"""Chat transcripts as marked-up training text that reads back exactly.

Each turn is written as ``<|im_start|>role``, a line feed, the text and ``<|im_end|>`` with a line
feed. The parser cuts at the end marks and takes one backslash out of any mark that has some.
Every turn is first written as it is and read back; where the result is not that one turn, its
control strings get a backslash (``<\\|im_end|>``), which the parser removes again, and a line feed in
its role becomes ``<|im_line|>``. The finished
conversation is read back once more as a whole, and a difference stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LINE = "<|im_line|>"
MARK = r"<(\\*)\|im_(start|end|line)\|>"
ESCAPED_MARK = r"<\\(\\*)\|im_(start|end|line)\|>"


def escape(text: Column) -> Column:
    """One more backslash in every control string, with or without backslashes."""
    return F.regexp_replace(text, MARK, r"<\\$1|im_$2|>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_MARK, r"<$1|im_$2|>")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(START) + 1), F.length(piece))
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def _safe(role: Column, text: Column) -> Column:
    """(role, text) as they can be written: escaped where reading them back would give something else."""
    plain = F.array(F.struct(role.alias("role"), text.alias("text")))
    back = parse(render(role, text))
    same = (back == plain) & ~F.contains(text, F.lit(START)) & ~F.contains(text, F.lit("<|im_end|>"))
    return F.when(same, F.struct(role.alias("role"), text.alias("text"))).otherwise(
        F.struct(F.replace(escape(role), F.lit("\n"), F.lit(LINE)).alias("role"), escape(text).alias("text"))
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and segments, whose texts joined give ``formatted``.

    A segment says whether it is under the loss mask: the texts of assistant turns are, and nothing
    else. Turns are ordered by number, those without one last, equal numbers by role and text. A null
    text or role counts as empty. Repeated rows are repeated turns; an empty table gives no rows. A conversation is one value and so must fit into 2 GB.
    """
    rows = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("safe", _safe(F.col("role"), F.col("text")))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("unnumbered", "turn", "role", "text", "safe"))).alias("turns"))

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            segment(F.concat(F.lit(START), turn["safe"]["role"], F.lit("\n")), F.lit(False)),
            segment(turn["safe"]["text"], turn["role"] == "assistant"),
            segment(F.lit(END), F.lit(False)),
        )

    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    chats = chats.select("conv_id", source.alias("source"), F.flatten(F.transform("turns", segments)).alias("segments"))
    chats = chats.withColumn("formatted", F.array_join("segments.text", ""))
    differs = F.raise_error(F.concat(F.lit("conversation does not read back: "), F.col("conv_id").cast("string"))).cast("string")
    return chats.select("conv_id", F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(differs).alias("formatted"), "segments")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Checksums of what the formatted conversations hold, read back from them.

    conv_id, n_turns, turns_sha256 (role and text of each turn, a line feed after each), loss_chars and
    loss_sha256 (the unescaped text under the loss mask), formatted_chars.
    """
    chats = format_chats(turns).withColumn("read", parse(F.col("formatted")))
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return chats.select("conv_id", F.size("read").cast("bigint").alias("n_turns"), lines.alias("lines"), loss.alias("loss"), F.length("formatted").cast("bigint").alias("formatted_chars")).select(
        "conv_id", "n_turns", F.sha2("lines", 256).alias("turns_sha256"), F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"
    )
