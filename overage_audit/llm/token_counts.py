"""Token counts under a unigram model, by dynamic programming shared in a trie.

A text is cut at white space and each pre-token is split into the vocabulary
pieces of the highest total log-probability. The forward scores of a prefix
are the same for every pre-token that starts with it. So new pre-tokens are
visited in trie order (sorted, neighbours share prefixes), scores are computed
once for each trie node, and the piece count at the end of a pre-token is
stored for all its later occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overage_audit.llm.common import resident
from overage_audit.llm.suffixes import SuffixMatcher, shared_prefix

# Marks the start of a pre-token in the vocabulary.
START = "▁"
# Pre-tokens each worker remembers; a full memory starts afresh.
MEMORY = 1_000_000


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability of each ordinary piece of a vocabulary file. Files of
    merge-based vocabularies hold ranks only, so probabilities follow Zipf's
    law: they fall as one over the rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 1) - total for rank, piece in enumerate(pieces)}


class UnigramCounter:
    def __init__(self, scores: dict[str, float]):
        self.matcher = SuffixMatcher(scores)
        # A letter outside the vocabulary costs one piece for each UTF-8 byte,
        # each a little less likely than any piece.
        self.byte_score = min(scores.values()) - 1
        self.known: dict[str, int] = {}

    def learn(self, words: list[str]) -> None:
        """Count the pieces of new pre-tokens. Equal scores go to fewer pieces."""
        moves, endings = self.matcher.moves, self.matcher.endings
        before, states, forward = "", [""], [(0.0, 0)]
        for word in sorted(START + w for w in words):
            shared = shared_prefix(before, word)
            del states[shared + 1:], forward[shared + 1:]
            state = states[shared]
            for at in range(shared, len(word)):
                seen = state + word[at]
                state = moves.get(seen)
                if state is None:
                    state = self.matcher.move(seen)
                states.append(state)
                found = endings[state]
                best = None
                for size, score in found:
                    total, pieces = forward[at + 1 - size]
                    option = (total + score, pieces - 1)
                    if best is None or option > best:
                        best = option
                if not found or found[-1][0] > 1:
                    size = len(word[at].encode("utf-8", "replace"))
                    total, pieces = forward[at]
                    option = (total + size * self.byte_score, pieces - size)
                    best = option if best is None else max(best, option)
                forward.append(best)
            self.known[word[1:]] = -forward[-1][1]
            before = word

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """(pre-tokens, pieces) of each text."""
        if len(self.known) > MEMORY:
            self.known.clear()
        if len(self.matcher.moves) > MEMORY:
            self.matcher.moves.clear()
        cut, known = [t.split() for t in texts], self.known
        self.learn([w for w in dict.fromkeys(chain.from_iterable(cut)) if w not in known])
        return [(len(words), sum([known[w] for w in words])) for words in cut]


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words`` and ``n_tokens`` of the whole
    text. Null and empty texts count 0; repeated rows are counted one by one;
    an empty table gives no rows. ``vocabulary`` is the path of a vocabulary
    file that every executor can read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = resident(("unigram", vocabulary), lambda: UnigramCounter(piece_scores(vocabulary)))
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                counts = counter.count([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))],
                    [id_col, "n_words", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"`{id_col}` {id_type}, n_words long, n_tokens long")
