"""N-best segmentation of text with a SentencePiece model.

A forward Viterbi pass computes the best score of every prefix. A backward A* search uses those scores as its heuristic.
Because the heuristic is exact, complete segmentations are produced in score order (Nagata, COLING 1994).

No piece spans two words, so a document's lattice is the concatenation of its word lattices, and the forward pass runs
once per distinct word in a batch. A document's N best segmentations can differ from its best only in the N - 1 words
with the smallest margin between their top two scores, so only those are searched. Long spans without spaces are split
into equally independent words wherever two adjacent characters never occur together in a piece.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillbook.llm.parcels import pack_array, concat_ranges, unpack_array
from tillbook.llm.vocabularies import WORD_START, pack_ids, pieces_span_words

# SentencePiece defaults for unknown characters: the penalty relative to the lowest piece score, and the decoded text.
_UNKNOWN_PENALTY, _UNKNOWN_TEXT = 10, " ⁇ "
# Scores are rounded to multiples of this, so that their sums are exact and equal scores compare as equal.
_SCORE_STEP = 2.0**-24
_LONG_WORD_BYTES = 48


class PieceModel:
    """A SentencePiece model's pieces as 1-indexed lattice edges, with their ``scores`` and packed ``ids``."""

    def __init__(self, model_proto: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        pieces = [
            piece.replace(WORD_START, " ")
            for piece in processor.id_to_piece(list(range(len(processor))))
        ]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            idx
            for idx in range(len(pieces))
            if not any(check(idx) for check in special_checks)
        ]
        self.trie = _DoubleArrayTrie([pieces[idx] for idx in normal_ids])
        self.scores = np.concatenate(
            [[-np.inf], _log_probabilities(np.array(processor.get_score(normal_ids)))]
        )
        self.ids = pa.array([b"", *(pack_ids([idx]) for idx in normal_ids)])

        self._byte_ids = {
            int(piece[1:-1], 16): idx
            for idx, piece in enumerate(pieces)
            if processor.is_byte(idx)
        }
        bytes_by_id = {idx: bytes([byte]) for byte, idx in self._byte_ids.items()}
        bytes_by_id |= {idx: pieces[idx].encode() for idx in normal_ids}
        bytes_by_id |= dict.fromkeys(
            [processor.unk_id(), len(pieces)], _UNKNOWN_TEXT.encode()
        )
        self._spellings = pa.array(
            [bytes_by_id.get(idx, b"") for idx in range(len(pieces) + 1)]
        )
        self._added_prefix = (
            " " if processor.normalize("a").startswith(WORD_START) else ""
        )
        self._by_word = not pieces_span_words(processor)
        self._are_joined = np.zeros((256, 256), bool)
        self._are_joined[:, 0x80:0xC0] = True
        for left_byte, right_byte in {
            pair for idx in normal_ids for pair in pairwise(pieces[idx].encode())
        }:
            self._are_joined[left_byte, right_byte] = True

    def n_best(self, texts: list[str], n: int) -> Iterator[list[tuple[float, bytes]]]:
        """Yield up to ``n`` (score, packed ids) segmentations for each text, best first."""
        words, text_offsets = self._words(texts)
        lattice = _Lattice(self, words.dictionary.view(pa.string()))
        word_ids = words.indices.to_numpy()
        best_ids, offsets = _get_buffer_and_offsets(lattice.best_ids.take(word_ids))
        for first, end in zip(text_offsets, text_offsets[1:]):
            doc_words = word_ids[first:end]
            by_margin = (
                np.arange(len(doc_words))
                if len(doc_words) < n
                else np.argpartition(lattice.margins[doc_words], n - 1)
            )
            candidates = np.sort(by_margin[: n - 1])
            fixed_score = float(
                lattice.best_scores[doc_words].sum()
                - lattice.best_scores[doc_words[candidates]].sum()
            )
            fixed_spans = zip(
                [first, *first + candidates + 1], [*first + candidates, end]
            )
            *fixed_ids, tail_ids = (
                best_ids[offsets[start] : offsets[stop]] for start, stop in fixed_spans
            )
            yield [
                (
                    fixed_score + score,
                    b"".join(
                        [
                            *(part for pair in zip(fixed_ids, ids) for part in pair),
                            tail_ids,
                        ]
                    ),
                )
                for score, ids in lattice.search_backwards(doc_words[candidates], n)
            ]

    def decode(self, ids: bytes) -> str:
        pieces = self._spellings.take(
            np.minimum(np.frombuffer(ids, "<u4"), len(self._spellings) - 1)
        )
        return str(pieces.buffers()[2], "utf-8", "replace").removeprefix(
            self._added_prefix
        )

    def ids_of_unknown(self, char: str) -> bytes:
        if not self._byte_ids:
            return pack_ids([self._library.unk_id()])
        return pack_ids([self._byte_ids[byte] for byte in char.encode()])

    def _words(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split the texts; return the words, with leading spaces, and each text's word offset."""
        normalised = [
            self._library.normalize(text).replace(WORD_START, " ").encode()
            for text in texts
        ]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_starts = np.cumsum([0, *map(len, normalised)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] != ord(" ")) & self._by_word
        )
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        if len(long_words := np.flatnonzero(np.diff(offsets) > _LONG_WORD_BYTES)):
            interior = concat_ranges(offsets[long_words] + 1, offsets[long_words + 1])
            is_boundary[interior] = ~self._are_joined[
                data[interior - 1], data[interior]
            ]
            offsets = np.flatnonzero(is_boundary)
        return pack_array(data, offsets).dictionary_encode(), np.searchsorted(
            offsets, text_starts
        )


class _Lattice:
    """Concatenated word lattices, each preceded by a separator, with the results of the forward Viterbi pass.

    ``best_scores`` and ``best_ids`` describe each word's best path; ``margins`` holds the score gap to its second best.
    """

    def __init__(self, model: PieceModel, words: pa.Array) -> None:
        self._lengths = lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._starts = starts = np.cumsum(lengths + 1) - lengths - 1
        codepoints = np.frombuffer(
            str(unpack_array(words, np.uint8).data, "utf-8").encode("utf-32-le"), "<i4"
        )
        codepoints = np.insert(
            codepoints, np.append(0, np.cumsum(lengths)), _DoubleArrayTrie.GAP
        )

        self._edges = model.trie.edges(codepoints)
        is_unknown = (self._edges[0] == 0) & (codepoints != _DoubleArrayTrie.GAP)
        unknown, inverse = np.unique(codepoints[is_unknown], return_inverse=True)
        self._edges[0, is_unknown] = len(model.scores) + inverse
        self._scores = np.append(
            model.scores, [model.scores[1:].min() - _UNKNOWN_PENALTY] * len(unknown)
        )
        unknown_ids = pa.array(
            [model.ids_of_unknown(chr(code)) for code in unknown], pa.binary()
        )
        ids = pa.concat_arrays([model.ids, unknown_ids])
        self._edge_ids, self._edge_borders = _get_buffer_and_offsets(ids)

        self._best, margins, last_lengths = self._forward()
        on_best_path = np.zeros(len(codepoints), bool)
        positions = starts + lengths
        while len(positions):
            on_best_path[positions] = True
            positions = positions - last_lengths[positions]
            positions = positions[last_lengths[positions] > 0]
        ends = np.flatnonzero(on_best_path)
        first_edges = np.searchsorted(ends, np.append(starts, len(codepoints)))
        best_ids, offsets = _get_buffer_and_offsets(
            ids.take(self._edges[last_lengths[ends] - 1, ends])
        )
        self.best_ids = pack_array(
            np.frombuffer(best_ids, np.uint8), offsets[first_edges]
        )
        self.best_scores = self._best[starts + lengths]
        self.margins = np.minimum.reduceat(margins[ends], first_edges[:-1])

    def search_backwards(
        self, words: np.ndarray, n: int
    ) -> Iterator[tuple[float, list[bytes]]]:
        """Yield the ``n`` best paths through a sequence of words as (score, packed ids per word), using A* search."""
        positions = [0]
        word_indices = [0]
        heuristic = [0.0]
        for word_index, (start, length) in enumerate(
            zip(self._starts[words].tolist(), self._lengths[words].tolist())
        ):
            positions += range(start + 1, start + length + 1)
            word_indices += [word_index] * length
            heuristic += (
                self._best[start + 1 : start + length + 1] + heuristic[-1]
            ).tolist()

        # Break priority ties by longest suffix, so that tied paths are completed depth-first.
        counter = count()
        frontier = [(-heuristic[-1], len(positions) - 1, next(counter), 0.0, ())]
        while frontier:
            _, end, _, score, path = frontier.pop(0)
            if not end:
                yield score, self._ids_by_word(path, len(words))
                n -= 1
            for length, edge in enumerate(self._edges[:, positions[end]].tolist(), 1):
                if edge:
                    start = end - length
                    new_score = score + self._scores.item(edge)
                    suffix = (word_indices[end], edge, path)
                    frontier.append(
                        (
                            -heuristic[start] - new_score,
                            start,
                            next(counter),
                            new_score,
                            suffix,
                        )
                    )
            # The heuristic is exact, so the frontier can safely be pruned to the top n suffixes.
            frontier = sorted(frontier)[:n]

    def _forward(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each prefix's Viterbi score, margin over the best alternative last edge, and last edge length."""
        size = self._edges.shape[1]
        best = np.zeros(size)
        margins = np.zeros(size)
        last_lengths = np.zeros(size, np.int16)
        starts, lengths = self._starts, self._lengths
        for prefix_len in range(1, lengths.max(initial=0) + 1):
            starts = starts[lengths >= prefix_len]
            lengths = lengths[lengths >= prefix_len]
            ends = starts + prefix_len
            edge_lens = np.arange(
                1, min(prefix_len, len(self._edges)) + 1, dtype=np.int16
            )[:, None]
            scores = best.take(ends - edge_lens) + self._scores.take(
                self._edges[: len(edge_lens)].take(ends, axis=1)
            )
            best[ends] = max_scores = scores.max(axis=0)
            last_lengths[ends] = best_lengths = (
                edge_lens * (scores == max_scores)
            ).max(axis=0)
            scores[best_lengths - 1, np.arange(len(ends))] = -np.inf
            margins[ends] = max_scores - scores.max(axis=0)
        return best, margins, last_lengths

    def _ids_by_word(self, path: tuple, word_count: int) -> list[bytes]:
        ids = [bytearray() for _ in range(word_count)]
        while path:
            word_index, edge, path = path
            ids[word_index] += self._edge_ids[
                self._edge_borders[edge] : self._edge_borders[edge + 1]
            ]
        return ids


class _DoubleArrayTrie:
    """Double-array trie of pieces. A node's child for a given symbol, if any, is at ``base[node] + symbol``."""

    GAP = 0x110000

    def __init__(self, pieces: list[str]) -> None:
        alphabet = {
            char: symbol for symbol, char in enumerate(sorted(set("".join(pieces))), 1)
        }
        self._symbols = np.zeros(self.GAP + 1, np.int32)
        self._symbols[list(map(ord, alphabet))] = list(alphabet.values())
        next_chars = defaultdict(set)
        for piece in pieces:
            for length, char in enumerate(piece):
                next_chars[piece[:length]].add(char)

        nodes, bases, parents, next_free = {"": 0}, {}, {}, len(alphabet) + 1
        for prefix, chars in next_chars.items():
            bases[nodes[prefix]] = base = next_free - alphabet[min(chars)]
            for char in chars:
                nodes[prefix + char], parents[base + alphabet[char]] = (
                    base + alphabet[char],
                    nodes[prefix],
                )
            next_free = base + alphabet[max(chars)] + 1
        self._bases, self._parents, self._pieces = (
            np.full(next_free + len(alphabet), fill) for fill in (0, -1, 0)
        )
        self._bases[list(bases)], self._parents[list(parents)] = list(
            bases.values()
        ), list(parents.values())
        self._pieces[[nodes[piece] for piece in pieces]] = np.arange(1, len(pieces) + 1)

    def edges(self, codepoints: np.ndarray) -> np.ndarray:
        """Return the matching piece at each [length - 1, end position], or 0. ``codepoints`` must end with ``GAP``."""
        symbols, rows = self._symbols.take(codepoints), []
        ends = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(ends):
            children = self._bases.take(nodes) + symbols.take(ends)
            matches = np.flatnonzero(self._parents.take(children) == nodes)
            ends = ends.take(matches)
            nodes = children.take(matches)
            rows.append(np.zeros(len(symbols), np.int32))
            rows[-1][ends] = self._pieces.take(nodes)
            ends += 1
        return np.stack(rows[:-1] or rows)


def _get_buffer_and_offsets(column: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and row offsets of an unsliced binary column."""
    return unpack_array(column, np.uint8).data, np.frombuffer(
        column.buffers()[1], np.int32
    )


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return rounded log probabilities, using unigram scores directly and converting BPE merge ranks by Zipf's law."""
    if (scores == scores.round()).all():
        weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(weights / weights.sum())
    return (scores / _SCORE_STEP).round() * _SCORE_STEP
