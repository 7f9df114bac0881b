"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

BPE gives every prefix of a word exactly one encoding, so one number per
prefix, the last token of its encoding, describes them all. It is found
without replaying merges: among the vocabulary tokens that end at the prefix
(found by an automaton over suffixes), it is the one that may
follow the last token of the prefix before it. Two tokens may stand side by
side when BPE would not have merged anything across their border earlier.
Back-pointers from the end of the word then spell out the ids.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overage_audit.llm.suffixes import SuffixMatcher, shared_prefix

# Ends every word inside the automaton's input; control characters are mapped
# to printable ones before, so it stands for nothing else.
END = "\0"
# Bytes of encoded words and chunks of text that a task remembers; past that it
# starts afresh. ENTRY is what an entry takes besides its letters.
MEMORY, ENTRY = 64 << 20, 200
# Pairs of tokens and automaton moves remembered, about 100 bytes each.
MOST_PAIRS, MOST_MOVES = 200_000, 100_000
# Texts encoded together.
STEP = 256
# Python's str.split() also cuts at these, the vocabulary's pattern doesn't.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level BPE."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder for a vocabulary file with word ends, lower case and byte-level
    letters. ``ids(text)`` gives the ids of a text, ``words(text)`` the same as
    text: for each word its ids and its tokens, joined by blanks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        vocab = model["vocab"]
        self.names = {str(i): t for t, i in [*vocab.items(), *self.special.items()]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self.parts = {vocab[a + b]: (rank, vocab[a], vocab[b]) for rank, (a, b) in enumerate(merges)}
        self.fits: dict[tuple[int, int], bool] = {}
        # Tokens by spelling, with END for the word end.
        self.matcher = SuffixMatcher({
            t.removesuffix(end) + END if t.endswith(end) else t: i
            for t, i in vocab.items() if t not in self.special and self._stands(i)
        })
        self.letters = {b: c for b, c in enumerate(byte_letters())}
        self.known: dict[str, str] = {}
        self.chunks: dict[str, str] = {}
        self.held = 0

    def _stands(self, token: int) -> bool:
        """Whether BPE ever yields ``token``: its two parts must be able to meet."""
        return token not in self.parts or self._may_meet(*self.parts[token][1:], self.parts[token][0])

    def _may_meet(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether ``left`` and ``right`` stay side by side (until the merge of
        rank ``before``): undo their merges from the latest on, and look for a
        merge across the border that would have come first. Of equal merges
        the left one comes first."""
        left_until = len(self.merged) if before is None else before
        right_until = left_until - 1
        while True:
            rank = self.merged.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            from_left, from_right = self.parts.get(left), self.parts.get(right)
            if from_left and (not from_right or from_left[0] > from_right[0]):
                left_until, left = from_left[0], from_left[2]
            elif from_right:
                right_until, right = from_right[0], from_right[1]
            else:
                return True

    def learn(self, words: list[str]) -> None:
        """Encode new ``words``. In sorted order, neighbours share prefixes,
        whose states and last tokens are kept."""
        moves, endings, fits, parts = self.matcher.moves, self.matcher.endings, self.fits, []
        for word in words:
            spelled = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
            parts.append((spelled + END, word))
        parts.sort()
        before, states, last, starts = "", [""], [-1], [0]
        for spelled, word in parts:
            shared = shared_prefix(before, spelled)
            del states[shared + 1:], last[shared + 1:], starts[shared + 1:]
            state = states[shared]
            for at in range(shared, len(spelled)):
                seen = state + spelled[at]
                state = moves.get(seen) or self.matcher.move(seen)
                states.append(state)
                for size, token in endings[state]:
                    pair = last[at + 1 - size] << 20 | token
                    ok = fits.get(pair)
                    if ok is None:
                        ok = fits[pair] = pair < 0 or self._may_meet(pair >> 20, token)
                    if ok:
                        last.append(token)
                        starts.append(at + 1 - size)
                        break
            before, ids, at = spelled, [], len(spelled)
            while at:
                ids.append(last[at])
                at = starts[at]
            ids.reverse()
            self.known[word] = " ".join(map(str, ids))

    def _chunks(self, text: str) -> list[str]:
        """``text`` cut at white space after normalisation, which no token
        crosses; special tokens count before it and stand alone."""
        out: list[str] = []
        for part in self.split_special.split(text) if "<|" in text else (text,):
            if part in self.special:
                self.chunks[part] = str(self.special[part])
                out.append(part)
                continue
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out += [c for c in regex.split(r"\s+", part) if c] if SEPARATORS.search(part) else part.split()
        return out

    def encode(self, texts: list[str]) -> list[str]:
        """The decimal ids of each text, joined by blanks."""
        if self.held > MEMORY:
            self.known.clear()
            self.chunks.clear()
            self.held = 0
        for memory, most in ((self.fits, MOST_PAIRS), (self.matcher.moves, MOST_MOVES)):
            if len(memory) > most:
                memory.clear()
        cut = [self._chunks(t) for t in texts]
        known, chunks = self.known, self.chunks
        new = {c: self.word.findall(c) for c in dict.fromkeys(chain.from_iterable(cut)) if c not in chunks}
        unknown = [w for w in dict.fromkeys(chain.from_iterable(new.values())) if w not in known]
        self.learn(unknown)
        for chunk, words in new.items():
            chunks[chunk] = " ".join([known[w] for w in words])
        for memory, added in ((known, unknown), (chunks, new)):
            self.held += sum(ENTRY + len(text) + len(memory[text]) for text in added)
        return [" ".join([chunks[c] for c in own]) for own in cut]

    def decode(self, ids: str) -> str:
        """Tokens joined by blanks, as the vocabulary names no other decoder."""
        return " ".join(map(self.names.__getitem__, ids.split()))


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
           with_ids: bool = False) -> DataFrame:
    """One row per row of ``docs``: id, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by blanks), ``decoded_sha256`` (of the decoded text) and,
    on request, ``token_ids``.

    ``vocabulary`` is the path of the vocabulary file, which every executor
    must be able to read. Null and empty texts have no tokens. Rows are
    independent: repeated rows give repeated results, an empty table none.
    """
    digest = lambda s: hashlib.sha256(s.encode("utf-8")).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Read anew by each task, so that a worker holds no memory between tasks.
        bpe = WordBpe(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                part = batch.slice(start, STEP)
                ids = bpe.encode([t or "" for t in part.column(1).to_pylist()])
                sizes = [i.count(" ") + bool(i) for i in ids]
                columns = [part.column(0), pa.array(sizes, pa.int64()),
                           pa.array(map(digest, ids), pa.string()),
                           pa.array([digest(bpe.decode(i)) for i in ids], pa.string())]
                if with_ids:
                    flat = np.fromstring(" ".join(ids), np.int32, sep=" ")
                    columns.append(pa.ListArray.from_arrays(pa.array([0, *accumulate(sizes)], pa.int32()), pa.array(flat)))
                yield pa.RecordBatch.from_arrays(columns, [id_col, *names])

    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * with_ids
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
