"""Byte-level BPE: exact token ids of whole texts, and the texts of token ids."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the tokenizer parts a text into pieces, which no token crosses.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer texts are handled in stretches of about so many characters.
STRETCH = 1 << 18


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if it can be printed, else the next one from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def stretches(text: str, size: int = STRETCH):
    """The text in parts that end before a space behind a word, where a piece always ends."""
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def read_spec(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)


class TokenTexts:
    """The bytes of every token of a vocabulary file, all that decoding needs."""

    def __init__(self, spec: dict):
        byte_of = byte_letters()
        self.bytes = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}

    def decode(self, ids: bytes | None) -> str:
        """The text of ids; unknown ids have none, and bytes that are no UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids or b"", dtype="<u4").tolist()
        return b"".join([self.bytes.get(i, b"") for i in numbers]).decode("utf-8", "replace")


class BytePairCodec(TokenTexts):
    """Encodes and decodes with a byte-level BPE vocabulary in the format of the tokenizers library.

    The ids of a piece follow from its prefixes. BPE gives every prefix exactly
    one last token: the longest token that ends there and that BPE would leave
    beside the last token of what stands before it. An automaton of all tokens
    finds those that end at each byte, so the work grows with the length of the
    piece, however long it is. Ids of known pieces are kept in two bounded
    generations, so that common ones survive.
    """

    def __init__(self, path: str, cached: int = 1 << 18):
        import ahocorasick
        import regex

        spec = read_spec(path)
        super().__init__(spec)
        vocabulary = spec["model"]["vocab"]
        self.size = {i: len(self.bytes[i]) for i in vocabulary.values()}
        self.matches = ahocorasick.Automaton()
        for i in vocabulary.values():
            self.matches.add_word(self.bytes[i].decode("latin-1"), i)
        self.matches.make_automaton()
        #: The number of the merge that joins two tokens, and for each token that number and its two parts.
        self.merge: dict[tuple[int, int], int] = {}
        self.parts = dict.fromkeys(self.size, (-1, -1, -1))
        for number, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]):
            pair = vocabulary[a], vocabulary[b]
            self.merge[pair] = number
            self.parts[vocabulary[a + b]] = (number, *pair)
        by_length = sorted(self.special, key=len, reverse=True)
        self.between = re.compile(f"({'|'.join(map(re.escape, by_length))})") if by_length else None
        self.pieces = regex.compile(PIECE)
        self.limit = cached
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.known: dict[tuple[int, int], bool] = {}

    def apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge joins two neighbouring tokens across their border before merge number `until`.

        The later of the two tokens' merges is undone step by step. At each step
        the tokens that then met at the border must not have been joined before
        that merge; of equal merges, the one further left came first.
        """
        while True:
            if self.merge.get((left, right), until) < until:
                return False
            (made_left, _, inner_left), (made_right, inner_right, _) = self.parts[left], self.parts[right]
            if made_left > made_right:
                left, until = inner_left, made_left
            elif made_right >= 0:
                right, until = inner_right, made_right + 1
            else:
                return True

    def follows(self, before: int, token: int) -> bool:
        """Whether BPE leaves `token` as it is behind the token `before`, or alone if that is -1."""
        found = self.known.get((before, token))
        if found is None:
            if before >= 0:
                found = self.apart(before, token, len(self.merge))
            else:
                number, left, right = self.parts[token]
                found = number < 0 or self.follows(-1, left) and self.follows(-1, right) and self.apart(left, right, number)
            if len(self.known) >= self.limit:
                self.known.clear()
            self.known[before, token] = found
        return found

    def piece_ids(self, piece: str) -> bytes:
        """The ids of one piece as little-endian unsigned 32-bit integers."""
        # lasts[n] is the last token of the first n bytes.
        lasts, size = [-1], self.size
        for end, token in self.matches.iter(piece.encode("utf-8", "surrogatepass").decode("latin-1")):
            # Tokens that end at the same byte come longest first.
            if end + 1 == len(lasts) and self.follows(lasts[end + 1 - size[token]], token):
                lasts.append(token)
        ids, at = [], len(lasts) - 1
        while at:
            ids.append(lasts[at])
            at -= size[lasts[at]]
        return np.array(ids[::-1], dtype="<u4").tobytes()

    def learn(self, piece: str) -> bytes:
        ids = self.old.get(piece) or self.piece_ids(piece)
        if len(piece) < 64:
            if len(self.young) >= self.limit:
                self.old, self.young = self.young, {}
            self.young[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as empty."""
        if not text:
            return b""
        out = []
        for part in self.between.split(text) if self.between else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            for stretch in stretches(part):
                out.append(b"".join([self.young.get(p) or self.learn(p) for p in self.pieces.findall(stretch)]))
        return b"".join(out)


@lru_cache(maxsize=1)
def codec(path: str) -> BytePairCodec:
    """The worker's codec; its caches serve all tasks that the worker runs."""
    return BytePairCodec(path)


@lru_cache(maxsize=1)
def texts_of(path: str) -> TokenTexts:
    """What a worker that only decodes keeps, a small part of the codec."""
    return TokenTexts(read_spec(path))


def token_ids(text: Column | str, tokenizer: str | None = None) -> Column:
    """The ids of each whole text, as little-endian unsigned 32-bit integers in a binary value.

    They equal those of the tokenizers library without added special tokens,
    truncation or padding. The strings of the vocabulary's special tokens get
    their own ids. Null and empty texts have no ids, equal texts equal ones; a very long
    text is handled in stretches, so that it needs memory for little more than itself.
    """
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("binary")
    def encode(texts):
        import pyarrow as pa

        return pa.array([codec(path).encode(t.as_py()) for t in texts], pa.binary())

    # Spark would run the function again for each use of its result, unless told that results may differ.
    return encode.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def token_text(ids: Column | str, tokenizer: str | None = None) -> Column:
    """The text of ids as token_ids() gives them; null counts as no ids."""
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("string")
    def decode(values):
        import pyarrow as pa

        return pa.array([texts_of(path).decode(v.as_py()) for v in values], pa.string())

    return decode(F.col(ids) if isinstance(ids, str) else ids)
