"""Normalization of words that were obfuscated to evade a filter, such as 'id1ot' or 'f*ck'.

Only tokens that show signs of obfuscation are checked, and a token is replaced only if it fully
matches one of the target words. This leaves 'mp3', 'e.g.' and 'looser' unchanged.
"""

import re
from collections.abc import Iterable
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.compute as pc

# Digits, symbols, and Cyrillic and Greek letters used as substitutes for each Latin letter.
HOMOGLYPHS = {
    "a": "4@аα",
    "c": "с",
    "e": "3е",
    "i": "1!іι",
    "l": "1",
    "o": "0оο",
    "p": "р",
    "s": "5$ѕ",
    "t": "7",
    "u": "υ",
    "y": "у",
}
# Soft hyphen and zero-width characters.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060"
SEPARATORS = "._-"

_SUBSTITUTE_CHARS = (
    "".join(HOMOGLYPHS.values()).replace("!", "") + "*" + INVISIBLE_CHARS
)
_MASKING_HINT_PATTERN = "|".join(
    [
        f"[a-z][{_SUBSTITUTE_CHARS}]|[{_SUBSTITUTE_CHARS}][a-z]|[a-z]![a-z]",
        f"([a-z][{SEPARATORS}]){{2}}[a-z]",
        *(letter * 3 for letter in ascii_lowercase),
    ]
)
_OPENING_MARKS = "*_\"'“«("
_CLOSING_MARKS = ".,;:!?_\"'”»)"
# Collapsing repeated characters to two keeps matching fast, however long the run is.
_REPEATED_CHAR_PATTERN = re.compile(r"([^*])\1{2,}")


def _masked_pattern(word: str) -> str:
    """Build a regex allowing homoglyphs, repeats, separators, and '*' for non-initial letters."""
    letters = [f"[{letter}{HOMOGLYPHS.get(letter, '')}]{{1,3}}" for letter in word]
    return f"[{SEPARATORS}]?".join(
        [letters[0], *(rf"(?:{letter}|\*)" for letter in letters[1:])]
    )


class Unmasker:
    """Restores masked forms of the given lowercase words, using the first word that matches."""

    def __init__(self, words: Iterable[str]):
        self.words = list(words)
        self.pattern = re.compile(
            "|".join(f"({_masked_pattern(word)})" for word in self.words)
        )

    def _restore(self, token: str) -> str:
        visible = token.translate(dict.fromkeys(map(ord, INVISIBLE_CHARS)))
        stripped = visible.lstrip(_OPENING_MARKS).rstrip(_CLOSING_MARKS)
        match = self.pattern.fullmatch(_REPEATED_CHAR_PATTERN.sub(r"\1\1", stripped))
        return (
            visible.replace(stripped, self.words[match.lastindex - 1])
            if match
            else token
        )

    def __call__(self, tokens: pa.Array) -> pa.Array:
        """Restore masked words in lowercase, whitespace-free tokens, preserving punctuation."""
        is_candidate = pc.match_substring_regex(tokens, _MASKING_HINT_PATTERN)
        restored = map(self._restore, tokens.filter(is_candidate).to_pylist())
        return pc.replace_with_mask(
            tokens, is_candidate, pa.array(restored, tokens.type)
        )
