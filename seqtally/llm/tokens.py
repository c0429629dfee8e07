"""Token ids of whole texts, with a cache of words inside each Python worker."""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

#: Characters that the tokenizer's split pattern always parts from a letter before them.
TAIL = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")
WORD_END = "</w>"
#: Words of Latin letters alone, which the tokenizer never parts; a dotted capital I would turn into a letter and a mark.
is_plain = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+").fullmatch


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and ends each word's last token in `</w>`.

    No token of such a tokenizer spans white space, so a text's ids are those
    of its space-separated words one after the other, and case does not count. A cache holds the
    ids of words as bytes, in two bounded generations: a full one becomes the old one, from
    which words in use are taken over, so that common words stay known. Ids equal
    those of `Tokenizer.encode(text, add_special_tokens=False)`. Each task has an encoder of its
    own, so that a worker which waits for other work holds no words.
    """

    def __init__(self, path: str, cached_words: int = 1 << 19):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # Plain words need no more than this before the same model takes them.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.normalizer = normalizers.Lowercase()
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        size = self.tokenizer.get_vocab_size()
        self.ends = np.zeros(size, dtype=bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends[i] = token.endswith(WORD_END)
        self.begins = {t.content[0] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.limit = cached_words
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """One array of unsigned 32-bit ids for each text; null counts as empty."""
        return [np.frombuffer(b"".join(x), dtype="<u4") for x in self._pieces(texts)]

    def lengths(self, texts: list[str | None]) -> list[int]:
        """The number of ids of each text."""
        return [sum(map(len, x)) // 4 for x in self._pieces(texts)]

    def _pieces(self, texts: list[str | None]):
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        missing = set(chain.from_iterable(split)).difference(self.young)
        if missing:
            if len(self.young) + len(missing) > self.limit:
                self.old, self.young = self.young, {}
                missing = set(chain.from_iterable(split))
            self._learn(self._taken_over(missing))
        return (map(self.young.__getitem__, words) for words in split)

    def _taken_over(self, words: set[str]) -> set[str]:
        """The words that are not in the old generation; the others are taken over."""
        known = words & self.old.keys()
        self.young.update(zip(known, map(self.old.__getitem__, known), strict=True))
        return words - known

    def _learn(self, missing: set[str]) -> None:
        # The ids of a word with punctuation behind it are those of the two parts.
        parts, unknown = [], set()
        for word in missing:
            if not is_plain(word):
                core = word.rstrip(TAIL)
                if len(core) < len(word) and (is_plain(core) or core and core[-1].lower()[-1].isalpha() and self.begins.isdisjoint(word)):
                    parts.append((word, core, word[len(core):]))
                    continue
            unknown.add(word)
        unknown.update([p[1] for p in parts], [p[2] for p in parts])
        self._encode(self._taken_over(unknown.difference(self.young)))
        ids = self.young
        ids.update([(word, ids[core] + ids[tail]) for word, core, tail in parts])

    def _encode(self, words: set[str]) -> None:
        # Plain words are one unit each, so many are encoded as one text and told apart by their last tokens.
        plain = [w for w in words if is_plain(w)]
        for at in range(0, len(plain), 1000):
            some = plain[at:at + 1000]
            ids = np.array(self.plain.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            stops = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            data = ids.tobytes()
            self.young.update([(w, data[a:b]) for w, a, b in zip(some, [0, *stops], stops, strict=False)])
        others = [w for w in words if not is_plain(w)]
        for w, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.young[w] = np.array(e.ids, dtype="<u4").tobytes()
