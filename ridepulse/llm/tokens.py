"""Token ids of texts in a lower-casing word-piece vocabulary, with the ids of words kept.

White space always separates tokens in this vocabulary, so a text's ids are those of its words in a
row. Only words not met before are encoded, many at a time. Words with characters whose normal form
or case needs the ``tokenizers`` library's own rules go through it one by one.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np

from ridepulse.llm.words import LOWER

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: All but printable characters that normalisation leaves alone and lower-casing maps one to one.
_ODD = re.compile(r"[^\x21-\x7e¡-įı-˿]")
#: The vocabulary's own rule for splitting lower-case words further.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼-¾]+|[\d²³¹¼-¾]|(?:[^\w\s]|_)+")
#: A full stop or comma that ends a word: always a token of its own, so that the word is the same with and without it.
_STOP = re.compile(rb"[.,](?<=[0-9a-z].)(?!\S)")
#: Words kept, and most bytes that they and their ids take. Beyond, only words met again since the last
#: time stay, at most half of these.
_KNOWN_WORDS, _KNOWN_BYTES = 400_000, 32_000_000
#: Parts of new words encoded together.
_LOT = 4_000


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)
def _tokenizers(vocabulary_file: str) -> tuple[Tokenizer, Tokenizer, np.ndarray]:
    """A tokenizer of whole texts, one of parts, and whether a token ends a part.

    A process loads them once: the library keeps some 50 MB of each that is let go.
    """
    # Tasks already keep all cores busy; threads of the library's own would mostly wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, pre_tokenizers

    whole = Tokenizer.from_file(vocabulary_file)
    whole.encode_special_tokens = True
    parts = Tokenizer(whole.model)
    parts.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    vocabulary = whole.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
    return whole, parts, ends


class WordEncoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids, without special tokens.

    Names of special tokens that occur in a text are ordinary text.
    """

    def __init__(self, vocabulary_file: str):
        self.whole, self.parts, self.ends = _tokenizers(vocabulary_file)
        self.known: dict[bytes, bytes] = {}
        self.again: set[bytes] = set()
        self.bytes = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as bytes, four for each id."""
        split = [_STOP.sub(rb" \g<0>", x.translate(LOWER)).split() for x in texts]
        used = set().union(*split)
        new = used.difference(self.known)
        self.again |= used - new
        if len(self.known) + len(new) > _KNOWN_WORDS or self.bytes > _KNOWN_BYTES:
            self._forget(used - new)
        new = list(new)
        for start in range(0, len(new), _LOT):
            self._learn(new[start : start + _LOT])
        self.bytes += sum(map(len, new)) + sum(len(self.known[w]) for w in new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _forget(self, used: set[bytes]) -> None:
        """Keeps the words in use, and of others those met again, while they fill no more than half the store."""
        kept = {w: self.known[w] for w in used}
        self.bytes = sum(len(w) + len(ids) for w, ids in kept.items())
        for word in self.again - used:
            if len(kept) > _KNOWN_WORDS // 2 or self.bytes > _KNOWN_BYTES // 2:
                break
            ids = kept[word] = self.known[word]
            self.bytes += len(word) + len(ids)
        self.known, self.again = kept, set()

    def _learn(self, words: list[bytes]) -> None:
        lines = b"\n".join(words).decode(errors="replace").split("\n")
        odd = [i for i, line in enumerate(lines) if _ODD.search(line)]
        for i in odd:
            self.known[words[i]] = np.array(self.whole.encode(lines[i], add_special_tokens=False).ids, "<u4").tobytes()
        if odd:
            left_out = set(odd)
            words = [w for i, w in enumerate(words) if i not in left_out]
            lines = [x for i, x in enumerate(lines) if i not in left_out]
        if not words:
            return
        # A space after each part, so that a line has as many spaces as parts.
        lines = _PARTS.sub(r"\g<0> ", "\n".join(lines).lower()).split("\n")
        encoded = self.parts.encode_batch_fast(["".join(lines[i : i + 500]) for i in range(0, len(lines), 500)], add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, "<u4") for x in encoded])
        part_ends = np.flatnonzero(self.ends[ids]) + 1
        data, begin = ids.tobytes(), 0
        for word, end in zip(words, (4 * part_ends[np.cumsum([x.count(" ") for x in lines]) - 1]).tolist()):
            self.known[word] = data[begin:end]
            begin = end
