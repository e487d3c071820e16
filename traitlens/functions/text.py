"""Expressions on texts and file names."""

from traitlens.functions.sql import literal

# A word is a run of letters, marks, digits and underscores, which may go on across single
# apostrophes and dots: "don't" and "3.14" stay whole, "re-do" splits. The quantifiers are
# possessive so that a very long dotted run cannot overflow the matcher's stack. The first
# branch changes no match: it is a quicker way to a plain word that a space, comma or line end ends.
WORD_PATTERN = r"[a-z]+(?=[ ,\n])|[\p{L}\p{M}\p{N}_]++(?:['’.][\p{L}\p{M}\p{N}_]++)*+"

_LINE_END = literal(r"\r\n|\r|\n")
_FINAL_LINE_END = literal(r"(?:\r\n|\r|\n)\z")
_TEXT_SUFFIX = literal(r"\.txt\z")


def words(text: str) -> str:
    """The lower-case words of a text, in reading order."""
    # Without the collation, lower() follows the machine's locale: in Turkish, "I" is not "i".
    lowered = f"string(lower(collate({text}, 'UNICODE')))"
    return f"regexp_extract_all({lowered}, {literal(WORD_PATTERN)}, 0)"


def split_lines(text: str) -> str:
    """The lines of a text. They end at LF, CRLF or CR; a final line end starts no new line."""
    trimmed = f"regexp_replace({text}, {_FINAL_LINE_END}, '')"
    return f"if({text} = '', array(), split({trimmed}, {_LINE_END}))"


def id_from_path(path: str) -> str:
    """A file's name without its folders and without one final ``.txt``."""
    return f"regexp_replace(substring_index({path}, '/', -1), {_TEXT_SUFFIX}, '')"


def concat_with_na(*parts: str, separator: str = "_") -> str:
    """Values joined into one label. A missing value is spelled ``NA`` instead of being skipped."""
    spelled = ", ".join(f"coalesce(string({part}), 'NA')" for part in parts)
    return f"concat_ws({literal(separator)}, {spelled})"
