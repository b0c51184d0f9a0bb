"""Character normalization using the replacement rules of a SentencePiece model.

The ``tokenizers`` library reads the same rules, but applies the shortest match to each grapheme and drops the
remainder, such as an accent after a ligature. SentencePiece applies the longest match at each position.
"""

import re
from collections.abc import Sequence
from functools import cache

import numpy as np

# Bit masks for the fields of a 32-bit double-array trie unit.
LEAF_BIT = 1 << 8
VALUE_BITS = 0x7FFFFFFF
LABEL_BITS = 0x800000FF


def parse_normalization_rules(charsmap: bytes) -> dict[str, str]:
    """Parse a precompiled character map: the trie size, the trie, then the null-terminated replacements it indexes."""
    size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", size // 4, offset=4).astype(np.int64)
    replacements = charsmap[4 + size :]
    bases = np.arange(len(units)) ^ (units >> 10 << ((units & 1 << 9) >> 6))
    labels = np.arange(1, 256)

    @cache
    def collect_rules(node: int) -> list[tuple[bytes, str]]:
        rules = []
        if units[node] & LEAF_BIT:
            start = units[bases[node]] & VALUE_BITS
            rules.append(
                (b"", replacements[start : replacements.index(0, start)].decode())
            )
        for label in labels[
            units.take(bases[node] ^ labels, mode="clip") & LABEL_BITS == labels
        ]:
            rules += [
                (bytes([label]) + suffix, value)
                for suffix, value in collect_rules(int(bases[node] ^ label))
            ]
        return rules

    return {source.decode(): replacement for source, replacement in collect_rules(0)}


class CharacterMap:
    """Normalizes text by longest-match replacement, leaving ``protected_symbols`` unchanged."""

    def __init__(self, charsmap: bytes, protected_symbols: Sequence[str] = ()):
        rules = parse_normalization_rules(charsmap) if charsmap else {}
        self._of_one = {
            ord(source): value for source, value in rules.items() if len(source) == 1
        }
        self._rules = rules and rules | {symbol: symbol for symbol in protected_symbols}
        self._longest = max(map(len, self._rules), default=0)
        patterns = [
            re.escape(symbol)
            for symbol in sorted(protected_symbols, key=len, reverse=True)
        ]
        if continuation_chars := sorted(
            {character for source in rules for character in source[1:]}
        ):
            patterns.append(f".[{re.escape(''.join(continuation_chars))}]+")
        self._clusters = re.compile(f"({'|'.join(patterns) or '(?!)'})", re.DOTALL)

    def _replace_longest(self, cluster: str) -> str:
        replaced, start = [], 0
        while start < len(cluster):
            source = cluster[start : start + self._longest]
            while len(source) > 1 and source not in self._rules:
                source = source[:-1]
            replaced.append(self._rules.get(source, source))
            start += len(source)
        return "".join(replaced)

    def apply(self, text: str) -> str:
        """Normalize ``text``, searching only where a multi-character rule may match and bulk-translating the rest."""
        if not self._rules:
            return text
        parts = self._clusters.split(text)
        parts[::2] = [part.translate(self._of_one) for part in parts[::2]]
        parts[1::2] = map(self._replace_longest, parts[1::2])
        return "".join(parts)
