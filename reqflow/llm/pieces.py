"""Token ids of whole texts, with each distinct word tokenised once per worker.

Works for tokenisers that drop white space and never join a letter with a
following ASCII character that is neither a letter nor white space, except in
their special strings.  Texts are cut at such places and at white space; the ids
of the parts, one after the other, are the ids of the text.  Texts that hold a
special string go through the tokeniser whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The tokeniser lower-cases this letter to an i and a dot that joins what follows.
_DOTTED_I, _LOWER_DOTTED_I = "\u0130", "i\u0307"
# Letters before an ASCII character that is no letter: always the end of a token.
_CUT = r"(\pL)([!-@\[-`{-~])"
_PLAIN = re.compile(r"[a-zß-öø-ÿ]+")
# Words whose ids a worker remembers: the first it meets, which are mostly the frequent ones.
REMEMBERED_WORDS = 200_000


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The lower-cased words of ``texts`` in order, and how many each text has."""
    lower = pc.fill_null(pc.ascii_lower(texts), "")
    if pc.any(pc.match_substring(lower, _DOTTED_I)).as_py():
        lower = pc.replace_substring(lower, _DOTTED_I, _LOWER_DOTTED_I)
    cut = pc.replace_substring_regex(lower, _CUT, r"\1 \2")
    lists = pc.ascii_split_whitespace(cut)
    words = lists.flatten()
    full = pc.not_equal(words, "")
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    counts = np.bincount(owner[full.to_numpy(zero_copy_only=False)], minlength=len(lists))
    return words.filter(full).dictionary_encode(), counts


class Pieces:
    """Ids of distinct words, remembered in one flat array."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
                                  or "(?!)", re.IGNORECASE)
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = str.maketrans({c: to_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))})
        self._known: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def of_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def of_word(self, word: str) -> list[int]:
        if not _PLAIN.fullmatch(word):
            return self.of_text(word)
        return [t.id for t in self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self._letters))]

    def of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many distinct words: one flat array, and where each word starts and ends in it."""
        codes = np.fromiter((-1 if c is None else c for c in map(self._known.get, words)), np.int64, len(words))
        new = np.flatnonzero(codes < 0)
        found = [self.of_word(words[i]) for i in new]
        flat = np.concatenate([self._ids, np.fromiter((i for ids in found for i in ids), np.uint32)])
        ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)])
        codes[new] = len(self._known) + np.arange(len(new))
        if room := max(0, REMEMBERED_WORDS - len(self._known)):
            self._known.update((words[i], int(codes[i])) for i in new[:room])
            self._ends = ends[:len(self._known) + 1]
            self._ids = flat[:self._ends[-1]]
        return flat, ends[codes], ends[codes + 1]


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def text_ids(texts: pa.Array, path: str) -> list[np.ndarray]:
    """The token ids of each text; null counts as empty."""
    pieces = load_pieces(path)
    words, counts = split_words(texts)
    flat, starts, stops = pieces.of_words(words.dictionary.to_pylist())
    codes = words.indices.to_numpy(zero_copy_only=False)
    take = (stops - starts)[codes]
    ends = np.cumsum(take)
    # Position of every id: where its word's ids start, and how far into the word it is.
    at = np.repeat(starts[codes] - (ends - take), take) + np.arange(ends[-1] if len(ends) else 0)
    bounds = np.concatenate([[0], ends])[np.cumsum(counts)]
    ids = np.split(flat[at], bounds[:-1])
    if special := with_special(texts, pieces):
        for i in special:
            ids[i] = np.array(pieces.of_text(texts[i].as_py()), np.uint32)
    return ids


def with_special(texts: pa.Array, pieces: Pieces) -> list[int]:
    """Indices of the texts that hold a special string in any case."""
    found = pc.match_substring_regex(texts, pieces.special.pattern, ignore_case=True)
    return np.flatnonzero(pc.fill_null(found, False).to_numpy(zero_copy_only=False)).tolist()
