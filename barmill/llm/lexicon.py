"""Weighted lexicon matching with Aho-Corasick, on text normalized to undo obfuscation."""

import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick

# Map Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "АВЕІЈКМНОРЅСТУХаеіјкморѕстухԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορτυ",
    "abeijkmhopsctyxaeijkmopsctyxdhabezhikmnoptyxaikvoptu",
)
# Leetspeak substitutions. Symbols are replaced only when followed by a word character.
_LEET_DIGITS = str.maketrans("0134578", "oieastb")
_LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}
_LEET_SYMBOL_PATTERN = re.compile(r"[@$!](?=\w)")

# Smoothing constant added to the word count, so a term scores similarly in all very short texts.
_LENGTH_OFFSET = 100


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __missing__(self, code: int) -> str | None:
        category = unicodedata.category(chr(code))
        replacement = chr(code).lower() if category[0] in "LMN" else " "
        self[code] = None if category == "Cf" else replacement
        return self[code]


# Map both cases of each homoglyph so that matching stays case-insensitive.
_NORMALIZATION_TABLE = _NormalizationTable(
    {ord(chr(code).swapcase()): latin for code, latin in _HOMOGLYPHS.items()}
    | _HOMOGLYPHS
    | _LEET_DIGITS
)


def normalize_words(text: str) -> list[str]:
    """Tokenize ``text`` into lowercase words, mapping homoglyphs and leetspeak to Latin letters.

    Invisible format characters are removed. Any other character that is not a letter, mark or
    number is a word separator.
    """
    text = _LEET_SYMBOL_PATTERN.sub(
        lambda match: _LEET_SYMBOLS[match[0]], unicodedata.normalize("NFKC", text)
    )
    return text.translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases that suppress any term matches inside them.

    Each term or phrase matches one or more whole words. A trailing ``*`` makes the last word a
    prefix match.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def rates(self, text: str) -> dict[str, float]:
        """Return length-normalized term frequencies, excluding matches inside exceptions.

        One occurrence contributes about 1 in a very short text and 0.5 in a 100-word text.
        """
        if not self.weights:
            return {}
        words = normalize_words(text)
        matches = [
            (end - length, term is not None, end, term)
            for end, entries in self._automaton.iter(f" {' '.join(words)} ")
            for length, term in entries
        ]
        # Sorting puts each exception before all the term matches it covers.
        counts, exception_end = Counter(), -1
        for _, is_term, end, term in sorted(matches):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term] += 1
        scale = _LENGTH_OFFSET / (len(words) + _LENGTH_OFFSET)
        return {term: count * scale for term, count in counts.items()}

    def density(self, text: str) -> float:
        """Return the weighted sum of :meth:`rates`."""
        return sum(self.weights[term] * rate for term, rate in self.rates(text).items())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms = [(term, term) for term in self.weights]
        for phrase, term in terms + [(phrase, None) for phrase in self.exceptions]:
            words = normalize_words(phrase)
            pattern = (
                f" {' '.join(words)}{'' if words and phrase.endswith('*') else ' '}"
            )
            entries = {(len(pattern), term if words else None)}
            automaton.add_word(pattern, automaton.get(pattern, set()) | entries)
        automaton.make_automaton()
        return automaton
