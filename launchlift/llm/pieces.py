"""SentencePiece encoding and decoding by merge rounds over many words at once.

No piece holds a space that follows a letter, so a text's pieces are those of its words, each
with the spaces before it. All new words of a batch of texts lie in one flat array of symbols.
Each round finds the best-ranked pair of every word, merges all its occurrences from the left
that don't overlap, and closes the gaps; words without a pair left leave the array.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from launchlift.llm.corpus import map_texts

SPACE = "▁"
CACHED_WORDS = 600_000
#: Size of the hash table of mergeable pairs, and the multiplier that spreads them.
SLOT_SHIFT = 44
SLOTS = 1 << (64 - SLOT_SHIFT)
MIX = 0x9E3779B97F4A7C15
SPACED_WORD = re.compile(" +[^ ]*")

ENCODED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
)


class PieceCoder:
    """Encoder and decoder with the vocabulary of a BPE model file.

    A symbol is a piece's id or, for a character that is no piece, the vocabulary's size plus
    its code point.
    """

    kept: dict[str, PieceCoder] = {}

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.unknown = model.unk_id()
        ids = range(self.size)
        names = [model.id_to_piece(i) for i in ids]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        self.byte_ids = {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.known = {names[i]: i for i in ids if not special[i] and not model.is_byte(i)}
        self.raw = [b"" if special[i] else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        for byte, i in self.byte_ids.items():
            self.raw[i] = bytes([byte])
        self.raw[self.unknown] = " ⁇ ".encode()
        ranked = sorted(self.known.items(), key=lambda item: (-model.get_score(item[1]), item[1]))
        pairs = {}
        for rank, (name, i) in enumerate(ranked):
            for cut in range(1, len(name)):
                left, right = self.symbol(name[:cut]), self.symbol(name[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (rank, i)
        self.pairs = np.full(SLOTS, -1, np.int64)
        self.ranks, self.merged = np.full(SLOTS, self.size), np.zeros(SLOTS, np.int64)
        for pair, (rank, i) in pairs.items():
            at = pair * MIX % 2**64 >> SLOT_SHIFT
            while self.pairs[at] >= 0:
                at = (at + 1) % SLOTS
            self.pairs[at], self.ranks[at], self.merged[at] = pair, rank, i
        characters = sorted((ord(name), i) for name, i in self.known.items() if len(name) == 1)
        self.codes, self.code_ids = np.array(characters, np.int64).reshape(-1, 2).T
        self.words: dict[str, tuple[str, bytes]] = {}

    @classmethod
    def of(cls, path: str) -> PieceCoder:
        """One coder for all tasks of a Python worker."""
        if path not in cls.kept:
            cls.kept[path] = cls(path)
        return cls.kept[path]

    def symbol(self, string: str) -> int | None:
        return self.known.get(string, self.size + ord(string) if len(string) == 1 else None)

    def slots(self, pair: np.ndarray) -> np.ndarray:
        """Where each pair is in the hash table, or a free slot if it's no piece."""
        at = (pair.view(np.uint64) * np.uint64(MIX) >> np.uint64(SLOT_SHIFT)).view(np.int64)
        other = np.flatnonzero((self.pairs[at] != pair) & (self.pairs[at] >= 0))
        while len(other):
            at[other] = (at[other] + 1) % SLOTS
            there = self.pairs[at[other]]
            other = other[(there != pair[other]) & (there >= 0)]
        return at

    def merge_rounds(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of all words, and the number of each symbol's word, in order."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        at = np.searchsorted(self.codes, codes).clip(max=len(self.codes) - 1)
        symbols = np.where(self.codes[at] == codes, self.code_ids[at], self.size + codes)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = []
        while len(symbols):
            at = self.slots(np.append(symbols[:-1] << 32 | symbols[1:], 0))
            rank = np.where(word == np.append(word[1:], -1), self.ranks[at], self.size)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            over = best == self.size
            done.append((word[over], symbols[over]))
            chosen = (rank == best) & ~over
            place = np.arange(len(word))
            run = place - np.maximum.accumulate(np.where(chosen, -1, place))  # 1, 2, .. along chosen neighbours
            chosen &= run % 2 == 1
            symbols = np.where(chosen, self.merged[at], symbols)
            stays = ~over & ~np.append(False, chosen[:-1])
            symbols, word = symbols[stays], word[stays]
        number, symbols = (np.concatenate(part) for part in zip(*done, strict=True)) if done else (word, symbols)
        order = np.argsort(number, kind="stable")
        return symbols[order], number[order]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        symbols, number = self.merge_rounds(words)
        ends = np.searchsorted(number, np.arange(len(words)), side="right")
        foreign = set(number[symbols >= self.size].tolist())
        symbols, made, start = symbols.tolist(), [], 0
        for k, end in enumerate(ends.tolist()):
            ids = symbols[start:end]
            made.append([i for s in ids for i in self.fallback(s)] if k in foreign else ids)
            start = end
        return made

    def fallback(self, symbol: int) -> list[int]:
        if symbol < self.size:
            return [symbol]
        spelled = [self.byte_ids.get(b) for b in chr(symbol - self.size).encode("utf-8", "replace")]
        return [self.unknown] if None in spelled else spelled

    def parts(self, texts: list[str]) -> list[list[str]]:
        """Words of each text, without the first of the spaces before them; all are known afterwards."""
        split = []
        for text in texts:
            text = text.replace(SPACE, " ")
            if "  " in text or text.startswith(" "):
                split.append([w[1:] for w in SPACED_WORD.findall(" " + text)])
            else:
                split.append(text.split(" ") if text else [])
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list({w for words in split for w in words}.difference(self.words))
        for word, ids in zip(new, self.encode_words([SPACE + w.replace(" ", SPACE) for w in new]), strict=True):
            self.words[word] = (",".join(map(str, ids)), b"".join(map(self.raw.__getitem__, ids)))
        return split

    def encode(self, text: str) -> list[int]:
        """Ids of a text, as the library gives them without begin, end or sampling."""
        [words] = self.parts([text])
        return [int(i) for w in words for i in self.words[w][0].split(",")]

    def decode(self, ids: list[int]) -> str:
        """Text of ids: bytes join up to characters, and the space put before the first word goes."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Number of tokens of every text, and digests of its ids and of the text decoded from them.

    ``model`` is the path of a BPE model file that all machines have. Null and empty texts have no
    token. Repeated rows are encoded each; other columns don't matter.
    """

    def compute(ids, texts):
        coder = PieceCoder.of(model)
        made = {"doc_id": ids, "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for words in coder.parts(texts):
            coded = [coder.words[w] for w in words]
            joined = ",".join([c[0] for c in coded])
            decoded = b"".join([c[1] for c in coded]).decode("utf-8", "replace").removeprefix(" ")
            made["n_tokens"].append(joined.count(",") + bool(joined))
            made["ids_sha256"].append(hashlib.sha256(joined.encode()).hexdigest())
            made["decoded_sha256"].append(hashlib.sha256(decoded.encode()).hexdigest())
        return made

    return map_texts(docs, compute, ENCODED_SCHEMA)
