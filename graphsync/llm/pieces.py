"""Sampled SentencePiece segmentations, and decoding.

A text has many segmentations into pieces of a vocabulary. ``sampled`` draws several different
ones for every text by the Gumbel top-k trick (Kool, van Hoof and Welling, "Stochastic Beams
and Where to Find Them", ICML 2019): the log-probability of each segmentation is perturbed
with Gumbel noise, and those with the largest values are a sample without replacement. An
A-star search over the lattice of pieces finds them without listing segmentations: a partial
path's bound is the perturbed log-mass of all its completions, which a backward pass knows
exactly, so that the best open path always leads straight to the next sample.

The vocabulary file holds merge ranks, not probabilities. A piece's weight is taken as one
over its rank (Zipf's law), and a byte's as one over the size of the vocabulary.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Segmentations drawn for a text.
SAMPLES = 2
#: Characters of text whose lattices are built together.
CHUNK_CHARS = 400_000
#: Runs without spaces of more bytes than this are cut, only where no piece of the vocabulary crosses.
LONG_RUN_BYTES = 256
#: Least distance of such cuts, about.
PART_BYTES = 64
_SPACE = "▁"
_RUN = re.compile(b" +[^ ]*")

RESULT = "doc_id bigint, sample int, ids array<int>, log_prob double, inclusion double"
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)
#: Bytes of a UTF-8 character by its first byte; 1 for bytes that start none.
_CHAR_BYTES = np.repeat(np.array([1, 2, 3, 4], np.int16), [192, 32, 16, 16])


class Vocabulary:
    """Pieces as a byte trie in arrays, with log-weights."""

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        size = model.get_piece_size()
        self.bytes_of = [b""] * size
        self.byte_id = np.zeros(256, np.int32)
        self.log_weight = np.full(size, -np.log(size))
        children: list = [{}]
        ends: list = [-1]
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes_of[i] = piece.replace(_SPACE, " ").encode()
                self.log_weight[i] = -np.log(1.0 - model.get_score(i))
                node = 0
                for b in self.bytes_of[i]:
                    if b not in children[node]:
                        children[node][b] = len(children)
                        children.append({})
                        ends.append(-1)
                    node = children[node][b]
                ends[node] = i
        self.log_weight -= np.log(np.exp(self.log_weight[[i for i in range(size) if self.bytes_of[i]]]).sum())
        # Nodes with children come first, so that a node's number is also its row in next.
        order = sorted(range(len(children)), key=lambda k: not children[k])
        number = {k: i for i, k in enumerate(order)}
        self.inner = sum(map(bool, children))
        self.next = np.full(self.inner * 256, -1, np.int32)
        for k in order[: self.inner]:
            for b, child in children[k].items():
                self.next[number[k] * 256 + b] = number[child]
        self.ends = np.array(ends, np.int32)[order]

    def found(self, data: np.ndarray, left: np.ndarray):
        """Places, length and ids of the pieces in ``data``, for one length after another.

        ``left`` is how many bytes a piece may have at each place, at least one.
        """
        at, node, length = np.arange(len(data)), np.zeros(len(data), np.int32), 0
        while len(at):
            node = self.next[node * 256 + data[at + length]]
            length += 1
            on = node >= 0
            at, node = at[on], node[on]
            end = self.ends[node]
            hit = end >= 0
            yield at[hit], length, end[hit]
            on = (node < self.inner) & (left[at] > length)
            at, node = at[on], node[on]


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def _runs(text: str, vocab: Vocabulary) -> list:
    """The text with a space before it, cut where a run of spaces begins, as UTF-8.

    Long runs are cut further, at places that lie inside no piece. Every segmentation has a
    border there, so the segmentations of the parts make up those of the whole run.
    """
    runs = _RUN.findall((" " + text).encode("utf-8", "surrogatepass"))
    if max(map(len, runs)) > LONG_RUN_BYTES:
        runs = [part for r in runs for part in (_parts(r, vocab) if len(r) > LONG_RUN_BYTES else [r])]
    return runs


def _parts(run: bytes, vocab: Vocabulary) -> list:
    """The run cut at places that no piece crosses."""
    data = np.frombuffer(run, np.uint8)
    crossing = np.zeros(len(data) + 1, np.int32)
    for at, length, _ in vocab.found(data, np.arange(len(data), 0, -1)):
        crossing[at + 1] += 1
        crossing[at + length] -= 1
    free = np.flatnonzero(np.cumsum(crossing)[:-1] == 0)
    cuts = [*free[np.diff(free // PART_BYTES, prepend=-1) > 0].tolist(), len(run)]
    return [run[a:b] for a, b in zip(cuts, cuts[1:])]


class Lattice:
    """All segmentations of different runs of text, their bytes end to end.

    ``mass[p]`` is the log of the summed weights of all ways from position ``p`` to the end of
    its run. Edges leaving a position lie together, from ``first[p]`` to ``first[p + 1]``, longest first.
    """

    def __init__(self, runs: list, vocab: Vocabulary):
        self.vocab = vocab
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        data = np.frombuffer(b"".join(runs), np.uint8)
        self.start = np.concatenate([[0], np.cumsum(sizes)])
        self.left = np.repeat(self.start[1:], sizes) - np.arange(len(data))  # bytes to the run's end
        froms, spans, pieces = [], [], []
        spelled = np.ones(len(data), bool)  # characters that are no piece are spelled in bytes
        for at, length, found in vocab.found(data, self.left):
            froms.append(at)
            spans.append(np.full(len(at), length, np.int16))
            pieces.append(found)
            spelled[at[_CHAR_BYTES[data[at]] == length]] = False
        at = np.flatnonzero(spelled)
        froms, spans, pieces = (
            np.concatenate([*x[::-1], last]) for x, last in ((froms, at), (spans, np.ones(len(at), np.int16)), (pieces, vocab.byte_id[data[at]])))
        order = np.argsort(froms, kind="stable")
        self.at, self.span, self.piece = froms[order], spans[order], pieces[order]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.at, minlength=len(data)))])
        self.log_weight = vocab.log_weight[self.piece]
        self._sum_up()

    def _sum_up(self) -> None:
        """Backward pass, for all positions equally far from their run's end at a time."""
        self.mass = np.zeros(len(self.left) + 1)
        self.chance = np.empty(len(self.at))  # of each edge among those leaving its position
        by_left = np.argsort(self.left, kind="stable")
        cuts = np.searchsorted(self.left[by_left], np.arange(1, (self.left.max() if len(self.left) else 0) + 2))
        ends = np.zeros(len(self.left) + 1, bool)
        ends[self.start] = True
        for a, b in zip(cuts, cuts[1:]):
            at = by_left[a:b]
            counts = self.first[at + 1] - self.first[at]
            starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
            edges = np.arange(counts.sum()) + np.repeat(self.first[at] - starts, counts)
            to = np.repeat(at, counts) + self.span[edges]
            ways = self.log_weight[edges] + np.where(ends[to], 0.0, self.mass[to])
            top = np.maximum.reduceat(ways, starts)
            total = top + np.log(np.add.reduceat(np.exp(ways - np.repeat(top, counts)), starts))
            self.mass[at] = total
            self.chance[edges] = np.exp(ways - np.repeat(total, counts))

    def walk(self, at: np.ndarray, stop: np.ndarray, keys: np.ndarray) -> tuple:
        """A random way from each position to its stop: edges in order, and whose each is."""
        who = np.arange(len(at))
        edges, owners = [], []
        who, at, stop = who[at < stop], at[at < stop], stop[at < stop]
        while len(at):
            edge, last = self.first[at], self.first[at + 1] - 1
            goal = _uniform(keys[who], stop - at) - self.chance[edge]
            on = np.flatnonzero((goal > 0) & (edge < last))
            while len(on):  # the longest piece is the likeliest by far, so few go on
                edge[on] += 1
                goal[on] -= self.chance[edge[on]]
                on = on[(goal[on] > 0) & (edge[on] < last[on])]
            edges.append(edge)
            owners.append(who)
            at = at + self.span[edge]
            on = at < stop
            at, who, stop = at[on], who[on], stop[on]
        if not edges:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        owners = np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(edges)[order], owners[order]


def _uniform(keys: np.ndarray, event) -> np.ndarray:
    """Random numbers in (0, 1) that only depend on a key and an event's number (splitmix64)."""
    x = keys + np.atleast_1d(event).astype(np.uint64) * _ODD[0]
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2**53 + 2.0**-54


def _gumbel_below(bound: np.ndarray, log_mass: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """Gumbel variables located at the log-masses, each known to lie below its bound."""
    return -np.logaddexp(-bound, np.log(-np.log(uniform)) - log_mass)


def draw(keys: list, texts: list, vocab: Vocabulary, samples: int) -> list:
    """For each text up to ``samples`` different ``(ids, log_prob, inclusion)``, best first.

    A text with fewer segmentations gets all it has. The search runs for all texts at once. An
    open branch stands for all ways that leave a found path at one position by an edge not yet
    taken there; its value is the largest perturbed log-probability among them.
    """
    runs = [_runs(t, vocab) if t else [] for t in texts]
    none = np.zeros(0, np.int64)
    if not any(runs):
        return [[(none, 0.0, 1.0)] for _ in texts]
    number = dict.fromkeys(chain.from_iterable(runs))
    lattice = Lattice(list(number), vocab)
    number = dict(zip(number, range(len(number))))
    cuts = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int64)
    run = np.fromiter(map(number.__getitem__, chain.from_iterable(runs)), np.int64, cuts[-1])
    doc_of = np.repeat(np.arange(len(texts)), np.diff(cuts))
    doc_key = np.array([xxhash.xxh64_intdigest(str(k)) for k in keys], np.uint64)
    run_key = _mixed(doc_key[doc_of], np.arange(len(run)) - cuts[doc_of])
    found: list = [[] for _ in texts]
    branches = None

    def follow(walkers, at, stop, docs, before, bound, old):
        """Complete one path for each of ``docs`` and open the branches along its new part."""
        nonlocal branches
        turn = len(found_at)
        edges, owner = lattice.walk(at, stop, _mixed(run_key[walkers], turn))
        place = np.searchsorted(docs, doc_of[walkers])[owner]
        chance = lattice.chance[edges]
        log_chance = np.log(chance)
        total = np.concatenate([[0.0], np.cumsum(log_chance)])
        begin = np.searchsorted(place, np.arange(len(docs) + 1))
        so_far = before[place] + total[:-1] - total[begin[place]]
        with np.errstate(divide="ignore"):
            mass = so_far + np.log(np.maximum(0.0, 1.0 - chance))
        # The smaller a branch's delay, the larger its perturbed log-mass.
        delay = np.log(-np.log(_uniform(_mixed(run_key[walkers], turn + samples)[owner], lattice.left[lattice.at[edges]]))) - mass
        paths = {}
        for k, d in enumerate(docs):
            paths[int(d)] = np.concatenate([old[k], edges[begin[k] : begin[k + 1]]])
            found[d].append((paths[int(d)], before[k] + total[begin[k + 1]] - total[begin[k]]))
        found_at.append(paths)
        # Later turns can't need more of a path's branches than there are samples.
        top = [a + np.argpartition(delay[a:b], samples)[:samples] if b - a > samples else np.arange(a, b) for a, b in zip(begin, begin[1:])]
        top = np.concatenate(top)
        edges, place, owner = edges[top], place[top], owner[top]
        value = -np.logaddexp(-bound[place], delay[top])
        step = top - begin[place] + np.array([len(p) for p in old], np.int64)[place]
        new = np.rec.fromarrays(
            [docs[place], value, so_far[top], lattice.at[edges], walkers[owner], np.left_shift(1, edges - lattice.first[lattice.at[edges]]),
             np.full(len(edges), turn), step],
            names="doc,value,before,at,walker,taken,turn,step")
        branches = new if branches is None else np.concatenate([branches, new])

    found_at: list = []
    everyone = np.flatnonzero(np.diff(cuts))
    first = -np.log(-np.log(_uniform(doc_key[everyone], 0)))
    follow(np.arange(len(run)), lattice.start[run], lattice.start[run + 1], everyone, np.zeros(len(everyone)), first, [none] * len(everyone))
    least = np.full(len(texts), -np.inf)  # the best value that wasn't drawn
    for turn in range(1, samples + 1):
        order = np.lexsort((branches["value"], branches["doc"]))
        last = order[np.flatnonzero(np.diff(branches["doc"][order], append=-1))]
        last = last[np.isfinite(branches["value"][last])]
        if turn == samples or not len(last):
            least[branches["doc"][last]] = branches["value"][last]
            break
        best = branches[last]
        edge, chance_left = _another(lattice, best, _uniform(_mixed(run_key[best["walker"]], turn), (1 << 33) + best["at"] - lattice.start[run[best["walker"]]]))
        # The branch stays open for what it still holds, below the value just drawn.
        with np.errstate(divide="ignore"):
            mass = best["before"] + np.log(np.maximum(0.0, chance_left))
        value = _gumbel_below(best["value"], mass, _uniform(_mixed(run_key[best["walker"]], turn), 1 << 34))
        branches["value"][last] = np.where(chance_left > 1e-12, value, -np.inf)
        branches["taken"][last] |= np.left_shift(1, edge - lattice.first[best["at"]])
        # From there on: the rest of the run, and all later runs of the text.
        later = cuts[best["doc"] + 1] - best["walker"]
        starts = np.concatenate([[0], np.cumsum(later)[:-1]])
        walkers = np.repeat(best["walker"] - starts, later) + np.arange(later.sum())
        at = lattice.start[run[walkers]]
        at[starts] = best["at"] + lattice.span[edge]
        old = [np.append(found_at[t][d][:j], e) for t, d, j, e in zip(best["turn"].tolist(), best["doc"].tolist(), best["step"].tolist(), edge)]
        follow(walkers, at, lattice.start[run[walkers] + 1], best["doc"], best["before"] + np.log(lattice.chance[edge]), best["value"], old)
    return [[(lattice.piece[path], float(p), float(-np.expm1(-np.exp(min(p - least[d], 50.0))))) for path, p in paths] or [(none, 0.0, 1.0)]
            for d, paths in enumerate(found)]


def _mixed(keys: np.ndarray, number) -> np.ndarray:
    """Keys made of keys and a number."""
    return (keys ^ (np.atleast_1d(number).astype(np.uint64) + np.uint64(1)) * _ODD[3]) * _ODD[1]


def _another(lattice: Lattice, branches: np.ndarray, uniform: np.ndarray) -> tuple:
    """An edge of each branch not taken yet, by chance, and the chance that is left after it."""
    first, count = lattice.first[branches["at"]], lattice.first[branches["at"] + 1] - lattice.first[branches["at"]]
    slots = np.arange(count.max())
    edges = np.minimum(first[:, None] + slots, (first + count - 1)[:, None])
    free = (slots < count[:, None]) & (np.right_shift(branches["taken"][:, None], slots) & 1 == 0)
    chance = np.where(free, lattice.chance[edges], 0.0)
    total = np.cumsum(chance, axis=1)
    slot = np.minimum((total <= (uniform * total[:, -1])[:, None]).sum(1), count - 1)
    rows = np.arange(len(slot))
    return edges[rows, slot], total[:, -1] - chance[rows, slot]


def sampled(docs: DataFrame, model: str, samples: int = SAMPLES) -> DataFrame:
    """Up to ``samples`` different segmentations of every text, one row for each.

    Returns ``doc_id``, ``sample`` (from 0), ``ids``, ``log_prob`` (natural, among all segmentations
    of the text) and ``inclusion``: the chance that a segmentation as likely is drawn at all, by
    which a sum over samples is weighted. Draws depend on the doc_id, so reruns agree. A null
    or empty text has one segmentation, without pieces. ``model`` is the path of a SentencePiece
    file; its bytes travel with the tasks.
    """
    with open(model, "rb") as file:
        content = file.read()

    def encode(batches):
        vocab = vocabulary(content)
        for batch in batches:
            keys, texts = batch["doc_id"].to_pylist(), batch["text"]
            sizes = pa.compute.fill_null(pa.compute.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes) // CHUNK_CHARS
            for a, b in _neighbours(part):
                rows = draw(keys[a:b], texts.slice(a, b - a).to_pylist(), vocab, samples)
                flat = [(keys[a + d], k, *x) for d, found in enumerate(rows) for k, x in enumerate(found)]
                ids = pa.ListArray.from_arrays(np.cumsum([0] + [len(x[2]) for x in flat]).astype(np.int32), np.concatenate([x[2] for x in flat]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in flat], pa.int64()), pa.array([x[1] for x in flat], pa.int32()), ids,
                     pa.array([x[3] for x in flat], pa.float64()), pa.array([x[4] for x in flat], pa.float64())],
                    ["doc_id", "sample", "ids", "log_prob", "inclusion"])

    return docs.select("doc_id", "text").mapInArrow(encode, RESULT)


def _neighbours(part: np.ndarray) -> list:
    """Bounds of the stretches of equal values."""
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def decoded(ids: Column, model: str) -> Column:
    """The text that a column of piece ids spells; null for null."""
    with open(model, "rb") as file:
        content = file.read()

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        spelled = vocabulary(content).bytes_of
        return column.map(lambda x: None if x is None else b"".join([spelled[i] for i in x])[1:].decode("utf-8", "replace"))

    return decode(ids)
