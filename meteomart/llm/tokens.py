"""Token ids of whole texts from a public tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from itertools import islice

import numpy as np

_KEPT_WORDS = 500_000
_KEPT_BETWEEN_TASKS = 20_000
#: Lower-case Latin letters alone: the tokenizer's text cleaning and splitting leave such a word as it is,
#: so it can go straight to the merge rules.
_CLEAN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+").fullmatch
_tokenizers: dict[str, "WordTokenizer"] = {}


class WordTokenizer:
    """A tokenizer for vocabularies that drop white space, so words can be encoded one by one.

    The ids of words seen before are kept, up to half a million words or so; then it starts anew.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        self._encoder = Tokenizer.from_file(path)
        self._ids: dict[bytes, bytes] = {}
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = [chr(b) for b in range(0x80)] + ["\ufffe"] * 0x80
        for c in range(0xDF, 0x100):  # the vocabulary writes each byte of a letter as a character of its own
            for byte, character in zip(chr(c).encode(), spell(chr(c))[0][0], strict=True):
                letters[byte] = character
        self._letters = "".join(letters)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each UTF-8 text, without special tokens, as unsigned 32-bit integers."""
        words = [text.lower().split() for text in texts]  # lower-cases ASCII alone; the tokenizer does the rest
        seen = set().union(*words)
        if len(self._ids) > _KEPT_WORDS:
            self._ids.clear()
        self._learn(seen.difference(self._ids))
        get = self._ids.__getitem__
        return [np.frombuffer(b"".join(map(get, w)), np.uint32) for w in words]

    def forget_rare_words(self) -> None:
        """Keep only the words learned first, most of them common ones.

        For the end of a task: its Python process lives on, also for tasks that encode nothing.
        """
        self._ids = dict(islice(self._ids.items(), _KEPT_BETWEEN_TASKS))

    def _learn(self, words: set[bytes]) -> None:
        # A full stop or comma after a letter is a token of its own: "sale." has the ids of "sale" and ".".
        marked = [w for w in words if w[-1:] in (b".", b",") and w[-2:-1].islower()]
        plain = list({w[:-1] for w in marked}.union(words.difference(marked), (b".", b",")).difference(self._ids))
        merge, table = self._encoder.model.tokenize, self._letters
        other = []
        for word in plain:
            if _CLEAN_WORD(word):
                self._ids[word] = array("I", [t.id for t in merge(charmap_decode(word, None, table)[0])]).tobytes()
            else:
                other.append(word)
        encoded = self._encoder.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
        self._ids.update(zip(other, (array("I", e.ids).tobytes() for e in encoded), strict=True))
        self._ids.update((w, self._ids[w[:-1]] + self._ids[w[-1:]]) for w in marked)


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python process."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]
