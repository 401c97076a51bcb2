r"""Chat template: ``<s>``, followed by ``<|role|>\ntext</s>\n`` for each turn.

Control strings in a role or text are escaped so that content cannot end its turn or inject another.
A backslash is inserted after the control string's first character: ``</s>`` becomes ``<\/s>``.
An already escaped control string gets an extra backslash, which keeps the escaping reversible.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    zip_with,
)

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>"
END = "</s>"
# The template delimiters, plus the instruction markers that common tokenizers treat as special.
CONTROL_STRINGS = (BEGIN, ROLE_OPEN, ROLE_CLOSE, END, "[INST]", "[/INST]")

_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(s[0])}(?=\\*+{re.escape(s[1:])})" for s in CONTROL_STRINGS
)
_TURN_PATTERN = (
    rf"(?s){re.escape(ROLE_OPEN)}(.*?){re.escape(ROLE_CLOSE)}\n(.*?){re.escape(END)}\n"
)


def escape(text: Column) -> Column:
    return regexp_replace(text, f"({_CONTROL_START_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def format_turn(role: Column, text: Column) -> Column:
    """Format a turn as a struct of ``head``, ``body`` (the escaped text) and ``tail``."""
    return struct(
        concat(lit(ROLE_OPEN), escape(role), lit(f"{ROLE_CLOSE}\n")).alias("head"),
        escape(text).alias("body"),
        lit(f"{END}\n").alias("tail"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted chat into an array of structs with the unescaped ``role`` and ``text``."""
    return zip_with(
        regexp_extract_all(formatted, lit(_TURN_PATTERN), 1),
        regexp_extract_all(formatted, lit(_TURN_PATTERN), 2),
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )
