"""Token ids of whole texts from token ids of their words.

Byte-pair and unigram tokenizers never merge across the space in front of a word, so a text's ids are
the ids of its words in order. Natural text repeats its words, and encoding one takes far longer than
looking it up: each worker process therefore keeps the packed ids of the words it has met. The table
is emptied when it is full, which costs time and never changes a result.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer, models, pre_tokenizers

# Words kept per worker process: about 200 MB of short strings.
WORD_LIMIT = 1_000_000

_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Marks that no contraction rule ("'s", "'ll") looks at.
_MARKS = r"!-&(-/:-@\[-`{-~"
# A word with its marks, or two of them on either side of a line's end.
_SHAPE = re.compile(f"([{_LATIN}]+)([{_MARKS}]*)(?:\n([{_LATIN}]+)([{_MARKS}]*))?")
# A space before a character that is surely not white space starts a new word.
_WORD_START = re.compile(f" (?=[!-~{_LATIN}])")


class UnevenSpaces(Exception):
    """A text has white space beside a space, so it must be cut with more care."""


class WordCodes(dict):
    """word -> packed ids of the word with the space before it; fills itself on first use."""

    def __init__(self, item_code: str, limit: int = WORD_LIMIT) -> None:
        super().__init__()
        self.item_code = item_code
        self.limit = limit

    def pack(self, ids: list[int]) -> bytes:
        return array(self.item_code, ids).tobytes()

    def code_of(self, word: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise UnevenSpaces
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = self.code_of(word)
        return code


class ByteLevelCodes(WordCodes):
    """Packed ids of texts under a byte-level BPE tokenizer file of the ``tokenizers`` library.

    ``encode(text)`` equals the library's ids of the whole text without added special tokens. The name of a
    special token inside a text gives that token, as the library does, or is ordinary text with
    ``plain_names``. Ids take 2 bytes where the vocabulary allows, else 4, little-endian.
    """

    def __init__(self, tokenizer_file: str, limit: int = WORD_LIMIT, plain_names: bool = False) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = plain_names
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.names = [token.content for token in added if not (plain_names and token.special)]
        self.width = id_width(self.tokenizer.get_vocab_size())
        super().__init__("H" if self.width == 2 else "I", limit)
        before = self.tokenizer.pre_tokenizer
        self.by_word = (
            isinstance(self.tokenizer.model, models.BPE)
            and self.tokenizer.normalizer is None
            and isinstance(before, pre_tokenizers.ByteLevel)
            and before.use_regex
            and not before.add_prefix_space
        )
        self.model = self.tokenizer.model
        if self.by_word:
            self.model._resize_cache(0)  # this table is the cache
        self.byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Ids of marks and of words at the start of a line, which have no space before them.
        self.bare: dict[str, bytes] = {"": b""}

    def clear(self) -> None:
        super().clear()
        self.bare = {"": b""}

    def _whole(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, text: str, space: str) -> bytes:
        """Ids of letters only, or of marks only."""
        known = text if text.isascii() and text != "\n" else self.byte_letters.pre_tokenize_str(text)[0][0]
        return self.pack([token.id for token in self.model.tokenize(space + known)])

    def _bare(self, text: str) -> bytes:
        if text not in self.bare:
            self.bare[text] = self._piece(text, "")
        return self.bare[text]

    def code_of(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return array(self.item_code, [token.id for token in self.model.tokenize("Ġ" + word)]).tobytes()
        shape = _SHAPE.fullmatch(word)
        if not shape:
            return self._whole(" " + word)
        letters, marks, head, head_marks = shape.groups()
        code = self._piece(word, "Ġ") if letters == word else self[letters] + self._bare(marks)
        return code + self._bare("\n") + self._bare(head) + self._bare(head_marks) if head else code

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word or any(name in text for name in self.names):
            return self._whole(text)
        first, *words = text.split(" ")
        try:
            return self._whole(first) + b"".join(map(self.__getitem__, words))
        except UnevenSpaces:
            first, *words = _WORD_START.split(text)
            return self._whole(first) + b"".join(map(self.__getitem__, words))


def id_width(vocabulary_size: int) -> int:
    """Bytes of an unsigned id: 2 for up to 65,536 ids, else 4."""
    return 2 if vocabulary_size <= 1 << 16 else 4
