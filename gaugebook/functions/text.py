"""Expressions that split text into lines and words."""


def split_at_line_ends(text: str) -> str:
    """Split text on LF, CRLF and CR. Two literal replacements are several times faster than a single regex."""
    return rf"split(replace(replace({text}, '\r\n', '\n'), '\r', '\n'), '\n')"


def first_line(text: str) -> str:
    """Extract the text before the first line break."""
    return rf"substring_index(substring_index({text}, '\n', 1), '\r', 1)"


def split_lines(text: str) -> str:
    """Split text into lines like a file reader: a trailing line break adds no line, and empty text has no lines."""
    has_trailing_empty = (
        rf"{text} = '' OR endswith({text}, '\n') OR endswith({text}, '\r')"
    )
    return (
        f"transform(array({split_at_line_ends(text)}), "
        f"pieces -> if({has_trailing_empty}, slice(pieces, 1, size(pieces) - 1), pieces))[0]"
    )


def split_words(line: str) -> str:
    """Split a line on single spaces, dropping trailing empty tokens.

    An empty line yields one empty token, and a line of only spaces yields none.
    """
    return f"CASE WHEN {line} != '' AND rtrim({line}) = '' THEN array() ELSE split(rtrim({line}), ' ') END"
