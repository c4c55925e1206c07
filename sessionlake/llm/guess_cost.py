"""Estimate how many guesses a secret value costs an attacker.

A value is cut into words, dates, repeats, keyboard walks and characters to be
guessed one by one, so that the product of their guesses is smallest.
"""

from __future__ import annotations

import re
from math import log10

#: Words that stand in passwords and placeholders, most common first.
COMMON_WORDS = (
    "password", "123456", "qwerty", "admin", "welcome", "letmein", "secret", "changeme", "example", "default",
    "master", "login", "dragon", "monkey", "sunshine", "princess", "football", "shadow", "summer", "winter", "spring",
    "autumn", "hello", "love", "test", "user", "root", "guest", "pass", "token", "your", "here", "none", "null", "true",
    "false", "dummy", "sample", "placeholder", "redacted", "hidden", "insert", "replace", "value", "string", "config",
    "server", "database", "service", "account", "public", "private", "company", "system", "access", "key", "api",
)
_RANKS = {w: i + 1 for i, w in enumerate(COMMON_WORDS)}
_LONGEST = max(map(len, COMMON_WORDS))
_PLAIN = str.maketrans("4301$5@", "aeoissa")
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {(a, b) for row in _ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
_DATE = re.compile(r"(?:19|20)[0-9]{2}(?:([-/._]?)(?:0[1-9]|1[0-2])(?:\1(?:0[1-9]|[12][0-9]|3[01]))?)?")
#: Characters that a repeat's pattern may have at most.
_PERIOD = 4


def _alphabet(value: str) -> float:
    """Log of the number of characters that a guesser must try at each place."""
    groups = ((r"[a-z]", 26), (r"[A-Z]", 26), (r"[0-9]", 10), (r"[^A-Za-z0-9]", 20))
    if re.fullmatch("[0-9a-f]+", value):
        return log10(16 if re.search("[a-f]", value) else 10)
    return log10(sum(n for pattern, n in groups if re.search(pattern, value)))


def guesses(value: str) -> float:
    """Decimal logarithm of the guesses for ``value``; 0 for an empty one.

    The time is proportional to the length, so very long values are whole too.
    """
    n = len(value)
    if not n:
        return 0.0
    single, lower = _alphabet(value), value.lower()
    plain = lower.translate(_PLAIN)
    dates = {m.end(): m for m in _DATE.finditer(value)}
    best = [0.0] + [float("inf")] * n
    walk, same = 0, [0] * (_PERIOD + 1)
    for end in range(1, n + 1):
        cost = best[end - 1] + single
        for size in range(3, min(_LONGEST, end) + 1):
            rank = _RANKS.get(plain[end - size:end]) or _RANKS.get(lower[end - size:end])
            if rank:
                varied = value[end - size:end] != lower[end - size:end] or plain != lower
                cost = min(cost, best[end - size] + log10(rank + 1) + 0.6 * varied)
        if end in dates:
            begin = dates[end].start()
            cost = min(cost, best[begin] + log10(120 * (1 if end - begin < 6 else 12 if end - begin < 8 else 365)))
        walk = walk + 1 if end > 1 and (lower[end - 2], lower[end - 1]) in _NEXT else 0
        if walk >= 2:
            cost = min(cost, best[end - 1 - walk] + log10(40 * (walk + 1)))
        for period in range(1, _PERIOD + 1):
            same[period] = same[period] + 1 if end > period and value[end - 1] == value[end - 1 - period] else 0
            if same[period] >= max(2, period):
                cost = min(cost, best[end - same[period]] + log10(same[period] + 1))
        best[end] = cost
    return best[n]
