"""Dictionary segmentation of unspaced Chinese text with a JVM regular expression.

A title is split left to right: at each position the longest dictionary word
that starts there, else one character. The dictionary is compiled into one
regular expression shaped like a trie, e.g. ``学(?:区(?:房)?|位)|...|.``: at
every node only one child can match the next character, and a child is tried
before ending the word, so the first match the engine finds is the longest
word. ``regexp_extract_all`` then runs inside the JVM with no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words dropped from keyword counts: 的 (of), 是 (is), 和 (and), 在 (at), 有 (has).
STOPWORDS = ("的", "是", "和", "在", "有")
MIN_TOKEN_CHARS = 2


def _escape(ch: str) -> str:
    """A letter or digit as itself, anything else as a code-point escape."""
    if ch.isalnum() and ord(ch) < 0x10000:
        return ch
    return "\\x{%x}" % ord(ch)


def _trie(words: Iterable[str]) -> dict:
    root: dict = {}
    for w in words:
        node = root
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = {}
    return root


def _render(node: dict) -> str:
    """Pattern for what may follow a trie node; empty at a leaf."""
    branches = []
    for ch in sorted(k for k in node if k):
        sub = _render(node[ch])
        branches.append(_escape(ch) + (sub if sub else ""))
    if not branches:
        return ""
    body = "|".join(branches)
    if "" in node:
        return "(?:" + body + ")?"
    return "(?:" + body + ")" if len(branches) > 1 else body


def dictionary_pattern(words: Iterable[str], fallback: bool = True) -> str:
    """Regular expression matching the longest dictionary word, else (with ``fallback``) one character."""
    clean = sorted({w for w in words if w})
    root = _trie(clean)
    branches = []
    for ch in sorted(root):
        sub = _render(root[ch])
        # With the fallback a one-character word needs no branch of its own: '.' matches it anyway.
        if sub or not fallback:
            branches.append(_escape(ch) + sub)
    if fallback:
        branches.append(".")
    return "(?s)(?:" + "|".join(branches) + ")" if branches else "(?!)"


def segment(text: Column, pattern: str) -> Column:
    """All tokens of ``text`` in order; null or empty text gives an empty array."""
    toks = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.coalesce(toks, F.array().cast("array<string>"))


def keep_tokens(tokens: Column, min_chars: int = MIN_TOKEN_CHARS, stopwords: Iterable[str] = STOPWORDS) -> Column:
    """Tokens with at least ``min_chars`` characters that are not stop words, in order."""
    stops = F.array(*[F.lit(s) for s in stopwords]) if stopwords else F.array().cast("array<string>")
    return F.filter(tokens, lambda t: (F.length(t) >= min_chars) & ~F.array_contains(stops, t))
