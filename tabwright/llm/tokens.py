"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

REMEMBER = 400_000
SLICE = 4_000_000


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The file of that name in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shipped_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's content (a few MB), for executors that can't read the file themselves."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut only where a letter, a space and a letter follow."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while 0 < cut < len(text) - 1 and not (text[cut - 1].isalpha() and text[cut + 1].isalpha()):
            cut = text.find(" ", cut + 1)
        if not 0 < cut < len(text) - 1:
            break
        yield text[start:cut]
        start = cut
    yield text[start:] if start else text


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    A byte-level BPE tokenizer that puts a space in front of the word it precedes never
    merges across a space between two visible characters, so texts may be cut there.
    New words of many texts are joined and encoded in one call; the tokens' byte lengths
    tell which ids belong to which word. Texts with other white space beside a space are
    given to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str, remember: int = REMEMBER):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special]
        size = self.tokenizer.get_vocab_size()
        self.widths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        self.remember, self.known, self.older = remember, {}, {}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids, without special tokens; none for null or an empty text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None], together: int = SLICE) -> Iterator[np.ndarray]:
        """The ids of each text, looking up the words of about ``together`` characters at a time."""
        held, size = [], 0
        for text in texts:
            held.append([self._parts(s) for s in slices(text)] if text else [])
            size += len(text or "")
            if size >= together:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _parts(self, text: str) -> list[str]:
        """The words of ``text``, or all of it if it holds a special token's string, which has an id of its own."""
        return [text] if any(token in text for token in self.special) else text.split(" ")

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        ids = self._whole(" " + " ".join(words))
        ends = np.cumsum([1 + len(w.encode()) for w in words])
        cuts = 4 * np.append(0, 1 + np.searchsorted(np.cumsum(self.widths[ids]), ends))
        raw, cuts = ids.tobytes(), cuts.tolist()
        self.known.update(zip(words, [raw[a:b] for a, b in zip(cuts, cuts[1:])]))

    def _encode(self, texts: list[list[list[str]]]) -> Iterator[np.ndarray]:
        if len(self.known) > self.remember:
            self.known, self.older = {}, self.known  # words that come again return from the older half
        new = set().union(*[words for parts in texts for words in parts]).difference(self.known)
        again = new.intersection(self.older)
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        new -= again
        if words := [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]:
            self._learn(words)
        for parts in texts:
            yield np.frombuffer(b"".join([self._joined(words) for words in parts]), "<u4")

    def _joined(self, words: list[str]) -> bytes:
        first = words[0]
        start = 1
        if not first and len(words) > 1:  # the text begins with a space
            first, start = " " + words[1], 2
        if not first[-1:].isspace():
            try:
                return self._whole(first).tobytes() + b"".join(map(self.known.__getitem__, words[start:]))
            except KeyError:  # a word with white space at an end
                pass
        return self._whole(" ".join(words)).tobytes()


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_json)
