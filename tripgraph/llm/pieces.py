"""SentencePiece encoding and decoding over a given vocabulary.

A unigram model's scores are log probabilities. An Aho-Corasick automaton of all
pieces runs once over the text. Wherever it stands, its output links name every
piece that ends there, and each relaxes the best score of that position
(Viterbi). The path with the highest sum of piece scores wins; among equals the
one whose last piece is longest.

A byte-pair model's scores are ranks of merges, whose sum means nothing. There
the same pass keeps, at each position, the piece that no merge joins with the last
piece of the best path to its start. Merging gives every beginning of a text just
one last piece, so the path is the one that merges in rank order leave. Whether
two pieces stay apart is looked up once per pair.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Encoded stretches that a task remembers before it starts afresh: about 120 MB.
REMEMBERED = 500_000

# Places for pairs of pieces that a task remembers: 38 MB.
PAIRS = 1 << 22

# Values of a model's type.
UNIGRAM, BPE = 1, 2

# Appended to a model, this switches off the space mark before each text and the
# removal of spaces: fields that come later in a message replace earlier ones.
_AS_GIVEN = b"\x1a\x04\x18\x00\x20\x00"

# Stands for a space mark of the text itself among stretches, which are never empty.
_MARK = ""


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, message[at : at + size]
        at += size


def model_type(model: bytes) -> int:
    """The type that the trainer's settings (field 2) name in their field 3; unigram if they name none."""
    settings = b"".join(value for number, value in _fields(model) if number == 2)
    return dict(_fields(settings)).get(3, UNIGRAM)


class Pieces:
    """Encoder and decoder for the pieces and scores of a SentencePiece model with byte pieces."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {*self.byte_ids, *(i for i in range(size) if vocabulary.is_control(i) or vocabulary.is_unknown(i))}
        names = {i: vocabulary.id_to_piece(i) for i in range(size) if i not in special}
        self.scores = np.array([vocabulary.get_score(i) for i in range(size)] + [0.0])
        self.lengths = np.array([len(names.get(i, "?")) for i in range(size)] + [1])
        # A character without a piece costs more than any piece and is spelled in bytes.
        self.unknown = size
        self.scores[size] = min(self.scores[i] for i in names) - 10
        if model_type(model) == BPE:
            self.merges = sentencepiece.SentencePieceProcessor(model_proto=model + _AS_GIVEN)
        else:
            self.merges = None
        self.names = names
        # Where a pair of pieces belongs by its hash: the pair seen there last, and whether it stays apart.
        self.pairs, self.apart = np.full(PAIRS, -1), np.zeros(PAIRS, bool)
        self._build_automaton()
        self.bytes = [names.get(i, "").replace(SPACE, " ").encode() for i in range(size)]
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        # Text may be cut before a space mark, and around line ends, if no piece reaches over the cut.
        joined = any(re.search(f"[^{SPACE}]{SPACE}|\n", name) for name in names.values())
        self.stretch = re.compile(r"(?s).+" if joined else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.known: dict[str, bytes] = {}

    def _build_automaton(self) -> None:
        """States are all beginnings of pieces; each links to its longest ending that is a state too."""
        piece_of, states = {name: i for i, name in self.names.items()}, {"": 0}
        for name in piece_of:
            for k in range(1, len(name) + 1):
                states.setdefault(name[:k], len(states))
        self.link, ending = np.zeros(len(states), np.int64), {"": []}
        for state in sorted(states, key=len)[1:]:
            shorter = next(state[k:] for k in range(1, len(state) + 1) if state[k:] in states)
            self.link[states[state]] = states[shorter]
            ending[state] = [piece_of[state], *ending[shorter]] if state in piece_of else ending[shorter]
        # Per state all pieces that end there, longest first, or a character without a piece.
        outputs = [ending[s] + [self.unknown] * (s[-1:] not in piece_of) for s in states]
        self.outputs = np.array(list(itertools.chain.from_iterable(outputs)))
        self.output_counts = np.array([len(o) for o in outputs])
        self.first_output = np.cumsum(self.output_counts) - self.output_counts
        moves = np.array([(states[s[:-1]] << 21 | ord(s[-1]), i) for s, i in states.items() if s] + [(1 << 62, 0)])
        self.moves, self.targets = moves[np.argsort(moves[:, 0])].T.copy()

    def _next_states(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Where each state goes with its next character, over links where it has no such move."""
        states, new, todo = states.copy(), np.zeros_like(states), np.arange(len(states))
        while len(todo):
            move = states[todo] << 21 | codes[todo]
            at = np.searchsorted(self.moves, move)
            found = self.moves[at] == move
            new[todo[found]] = self.targets[at[found]]
            todo = todo[~found & (states[todo] > 0)]
            states[todo] = self.link[states[todo]]
        return new

    def _stay_apart(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether merges leave each piece of ``ids`` whole and apart from the one before it.

        Nothing merges with an unknown character, so a piece after one stands as at the start.
        """
        base = self.unknown + 1
        pairs = before * base + ids
        slots = pairs * 2654435761 % PAIRS
        apart, new = self.apart[slots], np.flatnonzero(self.pairs[slots] != pairs)
        if len(new):
            asked, place = np.unique(pairs[new], return_inverse=True)
            both = [[i for i in divmod(p, base) if i != self.unknown] for p in asked.tolist()]
            left = self.merges.encode(["".join(map(self.names.__getitem__, ids)) for ids in both], num_threads=1)
            answers = np.array([a == b for a, b in zip(left, both)]) | (asked % base == self.unknown)
            apart[new] = answers[place]
            at = asked * 2654435761 % PAIRS
            # Of pairs that belong in one place, the last one stays.
            self.pairs[at] = asked
            last = self.pairs[at] == asked
            self.apart[at[last]] = answers[last]
        return apart

    def _best_paths(self, stretches: list[str]) -> list[bytes]:
        """Ids, as 32-bit integers, of the best path through each stretch.

        The automaton takes one character of every stretch at a time.
        """
        sizes = np.array([len(s) for s in stretches])
        codes = np.frombuffer("".join(stretches).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        # Longest first, so that those not yet at their end are always the first ones.
        order = np.argsort(-sizes, kind="stable")
        characters = (np.cumsum(sizes) - sizes)[order]
        # Each stretch has one place more than characters.
        first = np.cumsum(sizes + 1) - sizes - 1
        best, chosen = np.zeros(len(codes) + len(sizes)), np.full(len(codes) + len(sizes), self.unknown)
        states = np.zeros(len(sizes), np.int64)
        for t, n in enumerate(np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), side="right")):
            states = self._next_states(states[:n], codes[characters[:n] + t])
            places, counts = first[order[:n]] + t + 1, self.output_counts[states]
            begin = np.cumsum(counts) - counts
            ids = self.outputs[np.arange(counts.sum()) + np.repeat(self.first_output[states] - begin, counts)]
            starts = np.repeat(places, counts) - self.lengths[ids]
            if self.merges is not None:
                total = np.where(self._stay_apart(chosen[starts], ids), best[starts], -np.inf)
            else:
                total = best[starts] + self.scores[ids]
            top = np.maximum.reduceat(total, begin)
            # Written from the shortest to the longest winner, so that the longest stays.
            winners = np.flatnonzero(total == np.repeat(top, counts))[::-1]
            best[places] = top
            chosen[np.repeat(places, counts)[winners]] = ids[winners]
        back, live, trail = first + sizes, np.arange(len(sizes)), []
        while len(live):
            piece = chosen[back[live]]
            trail.append((live, piece, back[live]))
            back[live] -= self.lengths[piece]
            live = live[back[live] > first[live]]
        owner, piece, end = (np.concatenate(x[::-1]) for x in zip(*trail))
        order = np.argsort(owner, kind="stable")
        piece, cuts = piece[order].astype(np.int32), np.append(0, np.cumsum(np.bincount(owner, minlength=len(sizes))))
        flat = piece.tobytes()
        paths = [flat[4 * lo : 4 * hi] for lo, hi in itertools.pairwise(cuts.tolist())]
        for i in set(owner[order][piece == self.unknown].tolist()):
            lo, hi = cuts[i], cuts[i + 1]
            spelled = []
            for p, e in zip(piece[lo:hi].tolist(), end[order][lo:hi].tolist()):
                spelled += [p] if p != self.unknown else [self.byte_ids[b] for b in stretches[i][e - first[i] - 1].encode()]
            paths[i] = np.array(spelled, np.int32).tobytes()
        return paths

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers; the empty text has none.

        As in SentencePiece, spaces become marks and a text starts with one.
        """
        cut = []
        for text in texts:
            head, *others = text.split(SPACE)
            stretches = self.stretch.findall(SPACE + head.replace(" ", SPACE)) if text else []
            for part in others:
                # A mark that belongs to the text is spelled in bytes, lest it read as a space.
                stretches += [_MARK, *self.stretch.findall(part.replace(" ", SPACE))]
            cut.append(stretches)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(itertools.chain.from_iterable(cut)) - self.known.keys() - {_MARK})
        for i in range(0, len(new), 20_000):
            self.known.update(zip(new[i : i + 20_000], self._best_paths(new[i : i + 20_000])))
        self.known[_MARK] = np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
        return [b"".join(map(self.known.__getitem__, stretches)) for stretches in cut]

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded; control pieces are silent."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def read_model(path: str | None = None) -> bytes:
    """A model file's content, by default that of the folder named by ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
        return file.read()


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """(``doc_id``, ``ids``, ``n_tokens``, ``restored``): ids of each whole text, and whether they decode to it.

    Null and empty texts have no ids. ``model`` is a model file's content; it
    travels with the tasks, so executors need no copy of the file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                texts = [t or "" for t in part.column(1).to_pylist()]
                encoded = pieces.encode(texts)
                sizes = np.array([len(e) // 4 for e in encoded])
                flat = np.frombuffer(b"".join(encoded), np.int32)
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(flat))
                restored = [
                    pieces.decode(np.frombuffer(e, np.int32).tolist()) == t for e, t in zip(encoded, texts)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pa.array(sizes, pa.int64()), pa.array(restored, pa.bool_())],
                    ["doc_id", "ids", "n_tokens", "restored"],
                )

    docs = documents.select("doc_id", "text")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {doc_id}, ids array<int>, n_tokens long, restored boolean")
