r"""Chat template: special tokens for formatting conversation turns as one string, and helpers to parse it back.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello![/INST][REPLY]Hi.</s>[ROLE]tool[/ROLE]42[END]

To prevent turn injection, any marker in the message text is escaped with a backslash after its first character: `</s>`
becomes `<\/s>`, and `<\/s>` becomes `<\\/s>`. Nothing else changes, so removing one backslash restores the original.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.llm.frames import let

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
# Opening and closing markers for each standard role.
TURN_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
# Turns with a custom role include the role name explicitly.
ROLE = "[ROLE]"
ROLE_END = "[/ROLE]"
TURN_END = "[END]"

_OPENERS, _CLOSERS = zip(*TURN_MARKERS.values())
_MARKERS = (BOS_TOKEN, *_OPENERS, *_CLOSERS, ROLE, ROLE_END, TURN_END)
_INSIDE_MARKER_PATTERN = "|".join(
    rf"(?<={re.escape(marker[0])})(?=\\*+{re.escape(marker[1:])})"
    for marker in _MARKERS
)
_MARKER_START_PATTERN = rf"([<\[])(?:{_INSIDE_MARKER_PATTERN})"
_TURN_PATTERN = "(?s)({}|{}(.*?){})(.*?)(?:{})".format(
    "|".join(map(re.escape, _OPENERS)),
    re.escape(ROLE),
    re.escape(ROLE_END),
    "|".join(map(re.escape, (*_CLOSERS, TURN_END))),
)


def escape(text: Column) -> Column:
    """Escape all template markers in the text."""
    return F.regexp_replace(text, _MARKER_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Restore text that was escaped with `escape`."""
    return F.regexp_replace(text, rf"{_MARKER_START_PATTERN}\\", "$1")


def turn_prefix(role: Column) -> Column:
    """Return the prefix that opens a turn for the given role."""
    custom_prefix = F.concat(F.lit(ROLE), escape(role), F.lit(ROLE_END))
    return F.coalesce(
        _map_lookup(dict(zip(TURN_MARKERS, _OPENERS)), role), custom_prefix
    )


def turn_suffix(role: Column) -> Column:
    """Return the suffix that closes a turn for the given role."""
    return F.coalesce(
        _map_lookup(dict(zip(TURN_MARKERS, _CLOSERS)), role), F.lit(TURN_END)
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns, each with its `role` and unescaped `text`."""

    def parse_turn(turn: Column) -> Column:
        marker, custom_role, text = (
            F.regexp_extract(turn, _TURN_PATTERN, group) for group in (1, 2, 3)
        )
        role = F.coalesce(
            _map_lookup(dict(zip(_OPENERS, TURN_MARKERS)), marker),
            unescape(custom_role),
        )
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), 0), parse_turn
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # Include the marker's last character, or the decoder would drop a byte order mark at the start of the text.
        span_bytes = F.substring(
            utf32,
            (4 * span.start - 3).cast("int"),
            (4 * (span.end - span.start + 1)).cast("int"),
        )
        return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    # UTF-32 is fixed-width, so spans can be sliced by byte offset without scanning the preceding characters.
    return let(
        F.encode(formatted, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))[
        key
    ]
