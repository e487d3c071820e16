"""Pin the Unicode classes in tokenizer split patterns to tiktoken's definitions.

Each regex library ships its own Unicode tables, so a new code point can be a letter in one and
unassigned in another. Without pinning, token ids would depend on the installed versions.
"""

import sys
from functools import cache

import numpy as np
import regex
import tiktoken

from traitlens.llm.arrays import find_runs

_CLASS_OR_ESCAPE = regex.compile(r"(\\[pP]\{[^}]*\})|\\.", regex.DOTALL)
_SURROGATES = range(0xD800, 0xE000)


def pin_unicode_classes(pattern: str) -> str:
    r"""Rewrite a pattern for ``regex`` so each ``\p{...}`` matches exactly as in tiktoken."""
    pinned = _CLASS_OR_ESCAPE.sub(
        lambda match: _pin_unicode_class(match[1]) if match[1] else match[0], pattern
    )
    return f"(?V1)(?-f){pinned}"


@cache
def _pin_unicode_class(unicode_class: str) -> str:
    """Align a ``regex`` class with tiktoken, removing extra characters and adding missing ones."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    # With a vocabulary of single bytes, the token ids are the matched characters' UTF-8 bytes.
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        unicode_class,
        pat_str=f"{unicode_class}+",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    chunks = (all_chars[start : start + 256] for start in range(0, len(all_chars), 256))
    expected = set(
        b"".join(bytes(matcher.encode_ordinary(chunk)) for chunk in chunks).decode()
    )
    actual = set(regex.findall(unicode_class, all_chars))
    if extra := actual - expected:
        unicode_class = f"[{unicode_class}--[{_format_char_ranges(extra)}]]"
    if missing := expected - actual:
        unicode_class = f"[{unicode_class}{_format_char_ranges(missing)}]"
    return unicode_class


def _format_char_ranges(characters: set[str]) -> str:
    code_points = np.array(sorted(map(ord, characters)))
    starts, lengths = find_runs(code_points - np.arange(len(code_points)))
    ranges = zip(code_points[starts], code_points[starts + lengths - 1], strict=True)
    return "".join(rf"\U{first:08X}-\U{last:08X}" for first, last in ranges)
