"""Secret patterns and the trigram queries derived from them."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser

#: More ways than this to spell a pattern's literals are cut short at the point where they arise.
MAX_SPELLINGS = 64
#: Between two literals whose distance is not known.
GAP = None


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_length`` characters are secrets of ``kind``."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


ASSIGNMENT = SecretRule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    8,
    2,
)
#: Matches of these two are whole runs of their characters, so the least length can stand in the pattern.
ACCESS_KEY = SecretRule("access", "AKIA[A-Z0-9]{12,}", 16)
HEX_STRING = SecretRule("hex", "[0-9a-f]{32,}", 32)
#: In the order in which spans with one start are listed.
RULES = (ASSIGNMENT, ACCESS_KEY, HEX_STRING)


def spellings(tree) -> list[list[str | None]]:
    """The literals of a parsed pattern, in order, one list for each way through its branches."""
    found: list[list[str | None]] = [[]]
    for op, value in tree:
        if op is ops.LITERAL:
            parts = [[chr(value).lower()]]
        elif op is ops.SUBPATTERN:
            parts = spellings(value[3])
        elif op is ops.BRANCH:
            parts = [way for branch in value[1] for way in spellings(branch)]
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[:2] == (0, 1):
            parts = [[], *spellings(value[2])]
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0] >= 1:
            parts = [[*way, GAP] for way in spellings(value[2])]
        elif op is ops.AT:
            parts = [[]]
        else:
            parts = [[GAP]]
        if len(found) * len(parts) > MAX_SPELLINGS:
            parts = [[GAP]]
        found = [[*a, *b] for a, b in product(found, parts)]
    return found


def trigram_query(pattern: str) -> frozenset[frozenset[str]] | None:
    """Trigrams that any match of ``pattern`` must hold in lower case: one of the sets, whole.

    None when some way to match needs no trigram at all, so that the rule has to scan every text.
    """
    ways = set()
    for way in spellings(_parser.parse(pattern)):
        runs = "".join("\0" if part is GAP else part for part in way).split("\0")
        grams = frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2))
        if not grams:
            return None
        ways.add(grams)
    return frozenset(way for way in ways if not any(other < way for other in ways))
