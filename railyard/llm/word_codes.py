"""Token ids of whole texts from the ids of their distinct space-separated words.

A tokenizer that drops white space never forms a token across a space, so a
text can be cut at its spaces and each distinct piece encoded once.  Signs
between an ASCII letter and a space are never joined with the letter, so the
text is cut before them too, which leaves fewer distinct pieces.  Long texts thereby
fall into short pieces, and pieces reach the tokenizer in batches of similar
size in bytes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII signs between a letter and a space; apostrophes and the brackets of special tokens are left alone.
SIGNS = r"([A-Za-z])([!-&(-/:;=?@\[-`{}~]+)([ \n])"
#: Distinct pieces remembered by one task, and bytes of text per call of the tokenizer.
REMEMBERED = 200_000
BATCH_BYTES = 1 << 18


class WordCodes:
    """Encodes texts with one tokenizer file, remembering pieces between batches.

    With ``direct``, words of ASCII letters go straight to the tokenizer's
    model in lower case, which is all that a lower-casing tokenizer does to
    them first.  That is four times as fast.
    """

    def __init__(self, path: str, direct: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}  # ids as little-endian 32-bit numbers, which take the least memory
        self.direct = direct and self.tokenizer.encode("Ab", add_special_tokens=False).ids == np.frombuffer(self._model_ids("Ab"), "<u4").tolist()

    def _model_ids(self, word: str) -> bytes:
        return np.array([t.id for t in self.tokenizer.model.tokenize(word.lower())], "<u4").tobytes()

    def _encode_new(self, words: list[str]) -> None:
        if self.direct:
            plain = [w for w in words if w.isascii() and w.isalpha()]
            self.known.update((w, self._model_ids(w)) for w in plain)
            words = [w for w in words if w not in self.known]
        start = size = 0
        for i, word in enumerate(words):
            size += len(word) + 16
            if size >= BATCH_BYTES or i == len(words) - 1:
                batch = words[start:i + 1]
                codes = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
                self.known.update((w, np.array(c.ids, "<u4").tobytes()) for w, c in zip(batch, codes))
                start, size = i + 1, 0

    def pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Piece numbers of all texts in a row, pieces per text, and the ids of each distinct piece, four bytes each."""
        cut = pc.replace_substring_regex(texts.fill_null(""), SIGNS, r"\1 \2 ")
        lists = pc.split_pattern(pc.replace_substring(cut, "\n", " "), " ")
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        self._encode_new([w for w in words if w not in self.known])
        return coded.indices.to_numpy(), pc.list_value_length(lists).to_numpy(), [self.known[w] for w in words]

    def forget(self) -> None:
        """Free what a task remembered; its worker may idle beside other stages."""
        self.known.clear()
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def word_codes(path: str, direct: bool = False) -> WordCodes:
    """One encoder per worker process and tokenizer file."""
    return WordCodes(path, direct)


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; runs follow each other and may be empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]
