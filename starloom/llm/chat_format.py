r"""Format conversations as training text with a loss mask.

A template declares the roles: how a turn is headed, whether its text is
learned, and after which states it may come.  A finite-state machine over
those declarations checks the order of turns, and each turn becomes three
segments (head, text, end) with a loss flag each.

Control strings inside texts are broken up by a backslash after their first
character, and backslashes are doubled, so no text can end its own turn or
open another one and ``unescape`` restores every text exactly.

Defined results for odd input: a null text or role is empty, rows without a
turn number come last, rows that share a number are ordered by role and text
and all kept, roles that the template doesn't know are formatted under their
own name, never learned, and make the conversation invalid.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPLATE = {
    "roles": {
        "system": {"name": "System", "learn": False, "after": ["start"]},
        "user": {"name": "User", "learn": False, "after": ["start", "system", "assistant"]},
        "assistant": {"name": "Assistant", "learn": True, "after": ["user"]},
    },
    "head": "### ",
    "head_end": ": ",
    "end": "</turn>\n",
    "control": ["### ", "</turn>"],
}


def escape(text: Column, control: list[str]) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for word in control:
        text = F.replace(text, F.lit(word), F.lit(f"{word[0]}\\{word[1:]}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _lookup(pairs: dict[str, object], key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair]), key)


def format_conversations(turns: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, valid, formatted, and segments
    (text, loss) whose texts joined are ``formatted``."""
    roles = template["roles"]
    steps = {f"{before}>{role}": role for role, rule in roles.items() for before in rule["after"]}
    rows = turns.select("conv_id", F.struct(
        F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def segments(row: Column) -> Column:
        name = F.coalesce(_lookup({r: rule["name"] for r, rule in roles.items()}, row["role"]),
                          F.concat(F.lit("role="), escape(row["role"], [*template["control"], template["head_end"]])))
        learn = F.coalesce(_lookup({r: rule["learn"] for r, rule in roles.items()}, row["role"]), F.lit(False))
        return F.array(segment(F.concat(F.lit(template["head"]), name, F.lit(template["head_end"])), F.lit(False)),
                       segment(escape(row["text"], template["control"]), learn),
                       segment(F.lit(template["end"]), F.lit(False)))

    follow = lambda state, row: F.coalesce(
        _lookup(steps, F.concat(state, F.lit(">"), row["role"])), F.lit("invalid"))
    return grouped.select(
        "conv_id", (F.aggregate("rows", F.lit("start"), follow) != "invalid").alias("valid"),
        F.flatten(F.transform("rows", segments)).alias("segments")) \
        .select("conv_id", "valid", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column, template: dict = TEMPLATE) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, re.escape(template["end"]).replace("\\\n", "\n"), -1)
    roles = {rule["name"]: role for role, rule in template["roles"].items()}

    def turn(part: Column) -> Column:
        head = F.substring_index(part, template["head_end"], 1)
        name = F.substring(head, len(template["head"]) + 1, 2**31 - 1)
        role = F.coalesce(_lookup(roles, name), unescape(F.substring(name, len("role=") + 1, 2**31 - 1)))
        text = F.substr(part, F.length(head) + len(template["head_end"]) + 1)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def conversation_digests(turns: DataFrame, template: dict = TEMPLATE) -> DataFrame:
    """Digests of the turns and of the learned text, both read back from the
    formatted output, to compare a formatted corpus with its source."""
    read = format_conversations(turns, template).select(
        "conv_id", "valid", F.length("formatted").alias("formatted_chars"), read_turns(F.col("formatted"), template)
        .alias("turns"), F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                                  lambda s: unescape(s["text"])), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"), "valid")
