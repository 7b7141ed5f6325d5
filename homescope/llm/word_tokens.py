"""Token ids of many texts, with each distinct word tokenized once.

For tokenizers that never join text across white space, the ids of a text are
the ids of its words in order. Words repeat far more often than they are new, so
a worker keeps the ids of the words it has seen, and of the most used ones once there are too many.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np

from homescope.llm.wordarrays import Words, split_words


def ragged(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indices start[i] .. start[i] + count[i] - 1 for all i, one after another."""
    ends = np.cumsum(count)
    return np.repeat(start - (ends - count), count) + np.arange(int(ends[-1]) if len(ends) else 0)


class WordIds:
    """Ids of texts put together from the ids of their words; holds the ids of at most ``most`` words.

    Subclasses say how a text is cut into words and what the ids of new words are.
    """

    def __init__(self, most: int = 600_000):
        self._most = most
        # For each word, in order of the hashes: where its ids begin, how many they are, and how often the word was used.
        self._hash = np.zeros(0, dtype=np.uint64)
        self._start, self._count, self._uses = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self._ids = np.zeros(4096, dtype=np.int32)
        self._used = 0

    def _forget(self) -> None:
        """Keep the most used words, a quarter of those allowed."""
        kept = np.sort(np.argsort(-self._uses, kind="stable")[:self._most // 4])
        ids = self._ids[ragged(self._start[kept], self._count[kept])]
        self._hash, self._count, self._uses = self._hash[kept], self._count[kept], self._uses[kept]
        self._start = np.cumsum(self._count) - self._count
        self._ids[:len(ids)], self._used = ids, len(ids)

    def cut(self, texts: list[str | None]) -> Words:
        return split_words(texts, lower=False)

    def ids_of(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(from, to, ids, word): ids of words[from:to], and the position of the word that each belongs to."""
        raise NotImplementedError

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each new word begin, and how many they are."""
        counts = [np.zeros(0, dtype=np.int64)]
        begin = self._used
        for first, last, ids, word in self.ids_of(words):
            counts.append(np.bincount(word, minlength=last - first))
            if self._used + len(ids) > len(self._ids):
                self._ids = np.resize(self._ids, 2 * (self._used + len(ids)))
            self._ids[self._used:self._used + len(ids)] = ids
            self._used += len(ids)
        count = np.concatenate(counts)
        return begin + np.cumsum(count) - count, count

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text."""
        words = self.cut(texts)
        distinct, first, which, times = np.unique(words.hash, return_index=True, return_inverse=True, return_counts=True)
        if len(self._hash) + len(distinct) > self._most:
            self._forget()
        at = np.searchsorted(self._hash, distinct)
        new = np.append(self._hash, np.uint64(0))[at] != distinct
        new[at == len(self._hash)] = True
        start, count = self._learn(words.strings(first[new]))
        columns = (self._hash, distinct[new]), (self._start, start), (self._count, count), (self._uses, np.zeros_like(count))
        self._hash, self._start, self._count, self._uses = (np.insert(old, at[new], more) for old, more in columns)
        slot = at + np.cumsum(new) - new
        self._uses[slot] += times
        slot = slot[which]
        per_word = self._count[slot]
        per_text = np.bincount(words.text, weights=per_word, minlength=len(texts)).astype(np.int64)
        return self._ids[ragged(self._start[slot], per_word)], per_text


def _cuts_letters_from_signs(rules: dict) -> bool:
    """Whether a tokenizer's rules fold case and never join letters with other signs than an apostrophe."""
    normal = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
    steps = [s for s in (rules["pre_tokenizer"] or {}).get("pretokenizers", []) if s["type"] == "Split"]
    return "Lowercase" in normal and any(
        s["invert"] and s["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+") for s in steps
    )


# Letters A to Z are of one kind, other ASCII signs of another. An apostrophe and letters of other alphabets stay with their neighbours.
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[[b for b in range(33, 127) if chr(b) != "'"]] = 2
_KINDS[[b for b in range(128) if chr(b).isalpha()]] = 1


class WordTokens(WordIds):
    """Ids from a tokenizers file whose tokens never span white space.

    Most new words are a known one with a comma or a capital letter. If the tokenizer
    makes no difference there, texts are cut into lower-case letters and signs, so
    that fewer words are new, and plain letters go straight to the tokenizer's model.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self._tokenizer.to_str())
        self._fine = _cuts_letters_from_signs(rules)
        self._special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]) or "(?!)", re.IGNORECASE)

    def cut(self, texts: list[str | None]) -> Words:
        # Tokens that stand for themselves, like an end mark, must reach the tokenizer as they are.
        if self._fine and not any(t and self._special.search(t) for t in texts):
            return split_words(texts, kinds=_KINDS)
        return split_words(texts, lower=False)

    def ids_of(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        for at in range(0, len(words), 1000):
            some = words[at:at + 1000]
            plain = [self._fine and w.isascii() and w.isalpha() and w.islower() for w in some]
            others = [k for k, is_plain in enumerate(plain) if not is_plain]
            ids, of = [], []
            for k, word in enumerate(some):
                if plain[k]:
                    tokens = self._tokenizer.model.tokenize(word)
                    ids += [t.id for t in tokens]
                    of += [k] * len(tokens)
            code = self._tokenizer.encode_batch([[some[k] for k in others]], is_pretokenized=True, add_special_tokens=False)[0]
            word_of = np.concatenate([np.array(of, dtype=np.int64), np.array(others, dtype=np.int64)[np.array(code.word_ids, dtype=np.int64)]])
            order = np.argsort(word_of, kind="stable")
            yield at, at + len(some), np.array(ids + code.ids, dtype=np.int32)[order], word_of[order]
