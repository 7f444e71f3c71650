"""Tokenizing text lines into words, as built-in column expressions.

Words follow the shop's word count: split at every occurrence of any
separator character, trim each piece of every character up to U+0020 at
both ends (Java's ``String.trim``: tab and control characters included,
no-break space not), lower-case it with the Unicode default mapping, and
drop empty pieces and stop words.  No Unicode normalization is applied,
so composed and decomposed spellings stay different words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the note-line word count: '#', '%', '?', '!', '.', space,
# and carriage return and line feed so that multi-line text splits too.
NOTE_SEPARATORS = "#%?!. \r\n"

# Separator and stop word of the word count's defaults.
DEFAULT_SEPARATORS = " "
DEFAULT_STOP_WORDS = ("the",)

# Characters Java's String.trim removes: U+0000 to U+0020.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def separator_pattern(separators: str) -> str:
    """A regular expression character class matching any one separator."""
    if not separators:
        raise ValueError("at least one separator is needed")
    escaped = []
    for ch in separators:
        if ch == "\r":
            escaped.append("\\r")
        elif ch == "\n":
            escaped.append("\\n")
        elif ch == "\t":
            escaped.append("\\t")
        elif ch.isalnum():
            escaped.append(ch)
        else:
            escaped.append("\\" + ch)
    return "[" + "".join(escaped) + "]"


def java_trim(c: Column) -> Column:
    """Trim characters up to U+0020 from both ends, like Java's ``String.trim``."""
    return F.btrim(c, F.lit(JAVA_TRIM_CHARS))


def normalize_word(c: Column) -> Column:
    """Trim as Java does, then lower-case with the Unicode default mapping."""
    return F.lower(java_trim(c))


def split_words(line: Column, separators: str) -> Column:
    """Array of normalized pieces of ``line``; empty pieces are kept."""
    pieces = F.split(line, separator_pattern(separators), -1)
    return F.transform(pieces, normalize_word)
