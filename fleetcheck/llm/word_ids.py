"""Token ids of whole texts by a public tokenizer file, with a memory of words seen before."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The tokenizer's definition as text; `folder` defaults to the variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class WordEncoder:
    """Encodes texts word by word.

    It suits tokenizers that drop white space, keep letters apart from
    punctuation, and never join what either separates: then the ids of a text
    are those of its words in turn, and a word needs the tokenizer only once.
    At most `remembered` words are held at a time.
    """

    def __init__(self, definition: str, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        self._remembered = remembered
        self._ids: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(1 + max(vocabulary.values()), bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # Marks that may follow a word; one that ends a special token is not cut from it.
        special = self._tokenizer.get_added_tokens_decoder().values()
        self._marks = "".join(set(string.punctuation) - {token.content[-1] for token in special})
        # The same model behind plain splits at spaces, for words that need no other preparation.
        self._plain = Tokenizer(self._tokenizer.model)
        self._plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        trial = "Été Größe über the Señor"
        self._lowers = self._ids_of(self._plain, trial.lower()) == self._ids_of(self._tokenizer, trial)

    @staticmethod
    def _ids_of(tokenizer, text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of Latin-1 letters, encoded as one text and cut after each token that ends a word."""
        text = " ".join(words)
        ids = np.array(self._ids_of(self._plain, text.lower()) if self._lowers else self._ids_of(self._tokenizer, text),
                       "<u4")
        ends = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
        if len(ends) != len(words):  # the vocabulary marks no ends
            return self._encode(words)
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn(self, words: set[str]) -> None:
        # Marks after a letter are tokens of their own, so "word," is "word" and ",". Letters that become
        # several characters in lower case may end with one that isn't a letter, so their words stay whole.
        stems = {w: stem if (stem := w.rstrip(self._marks))[-1:].isalpha() and len(stem.lower()) == len(stem) else w
                 for w in words}
        new = {s for s in stems.values() if s not in self._ids}
        new |= {tail for w, stem in stems.items() if (tail := w[len(stem):]) and tail not in self._ids}
        letters = [s for s in new if s.isalpha() and max(s) < "\u0100"]
        others = list(new.difference(letters))
        self._ids.update(zip(letters, self._encode_letters(letters), strict=True))
        self._ids.update(zip(others, self._encode(others), strict=True))
        for word, stem in stems.items():
            if len(stem) < len(word):
                self._ids[word] = self._ids[stem] + self._ids[word[len(stem):]]

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers; none for a null or empty text."""
        words = (text or "").replace("\n", " ").split(" ")
        ids = list(map(self._ids.get, words))
        if None in ids:
            if len(self._ids) > self._remembered:
                self._ids.clear()
            self._learn({w for w in words if w not in self._ids})
            ids = map(self._ids.__getitem__, words)
        return np.frombuffer(b"".join(ids), "<u4")


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process, so that a task starts with the words of those before it."""
    return WordEncoder(definition)
