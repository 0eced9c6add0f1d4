"""One chat template for conversations stored in different JSON layouts.

A record's nested field paths, without values and types, are hashed.  The hash selects
a declared ``Layout``, which says where roles and texts are.  Turns are written as

    <|im_start|>role
    text<|im_end|>

and control strings inside texts are escaped so that they can be read back.  Only
DataFrame functions run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """``shape`` names the fields as ``schema_of_variant`` prints them, without types of plain values.

    Either ``turns`` is the path of a list whose items hold ``role`` and ``text``,
    or ``fields`` lists (role, field) in the order of the turns.
    """

    shape: str
    turns: str = ""
    role: str = "role"
    text: str = "content"
    roles: dict[str, str] = field(default_factory=dict)
    fields: tuple[tuple[str, str], ...] = ()

    def read(self, record: Column) -> Column:
        if self.fields:
            return F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(F.variant_get(record, f"$.{name}", "string"), F.lit("")).alias("text"))
                             for role, name in self.fields])
        items = F.variant_get(record, self.turns, f"array<struct<`{self.role}`:string,`{self.text}`:string>>")

        def turn(item: Column) -> Column:
            role = F.coalesce(item[self.role], F.lit(""))
            for old, new in self.roles.items():
                role = F.when(item[self.role] == old, new).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(item[self.text], F.lit("")).alias("text"))

        return F.transform(items, turn)


LAYOUTS = (
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", turns="$.messages"),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", turns="$.conversations", role="from", text="value",
           roles={"human": "user", "gpt": "assistant"}),
    Layout("OBJECT<prompt, response>", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("OBJECT<instruction, output, system>", fields=(("system", "system"), ("user", "instruction"), ("assistant", "output"))),
)


def escape(text: Column) -> Column:
    r"""Put one more backslash between each ``<`` and ``|`` that nothing but backslashes parts."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    for plain, coded in (("%", "%25"), ("\n", "%0A"), ("<|", "%3C|")):
        role = F.replace(role, F.lit(plain), F.lit(coded))
    return role


def _unescape_role(role: Column) -> Column:
    for coded, plain in (("%3C", "<"), ("%0A", "\n"), ("%25", "%")):
        role = F.replace(role, F.lit(coded), F.lit(plain))
    return role


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``fingerprint``, ``formatted`` and ``loss`` to rows with a JSON string ``record``.

    ``loss`` holds for each turn how many code points to skip from the turn's start
    and how many to learn after them: an assistant's text, else none.  A missing
    role or text is empty; a record without turns is an empty text.  Where the
    record is null, no JSON, or of an unknown layout, ``formatted`` and ``loss`` are
    null; its fingerprint tells which layout to declare.  Columns of the three names are
    replaced, and names that begin with ``_chat_`` are reserved.
    """
    shape = F.regexp_replace(F.schema_of_variant("_chat_record"), r": (?!OBJECT<|ARRAY<)\w+(\(\d+,\s?\d+\))?(?=[,>])", "")
    rows = records.withColumn("_chat_record", F.try_parse_json("record")).withColumn("fingerprint", F.xxhash64(shape))
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(layout.shape)), layout.read(F.col("_chat_record"))).otherwise(turns)
    heads = F.transform("_chat_turns", lambda t: F.struct(
        F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("text"),
        (t["role"] == "assistant").alias("learn")))
    rows = rows.withColumn("_chat_turns", turns).withColumn("_chat_parts", heads)
    loss = F.transform("_chat_parts", lambda p: F.struct(F.length(p["head"]).alias("skip"), F.when(p["learn"], F.length(p["text"])).otherwise(0).alias("take")))
    text = F.array_join(F.transform("_chat_parts", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "")
    return rows.withColumns({"formatted": text, "loss": loss}).drop("_chat_record", "_chat_turns", "_chat_parts")


def _turn_texts(formatted: Column) -> Column:
    parts = F.split(formatted, r"<\|im_start\|>")
    return F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation."""
    def turn(part: Column) -> Column:
        head = F.instr(part, "\n")
        return F.struct(_unescape_role(F.substring(part, F.lit(1), head - 1)).alias("role"),
                        unescape(F.substring(part, head + 1, F.length(part) - head - len(END))).alias("text"))

    return F.transform(_turn_texts(formatted), turn)


def learnt_texts(formatted: Column, loss: Column) -> Column:
    """The texts that the loss mask covers, unescaped, one for each turn that has any."""
    covered = F.zip_with(_turn_texts(formatted), loss, lambda part, m: F.when(
        m["take"] > 0, unescape(F.substring(part, m["skip"] - len(START) + 1, m["take"]))))
    return F.filter(covered, lambda text: text.isNotNull())


def chat_digest(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """Counts and hashes of turns and learnt texts, all read back from the formatted text."""
    rows = formatted.withColumns({"turns": read_turns(F.col("formatted")), "learnt": learnt_texts(F.col("formatted"), F.col("loss"))})
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return rows.select(key, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "fingerprint")
