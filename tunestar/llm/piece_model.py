"""A SentencePiece BPE model: normalisation with source positions, merging and decoding."""

from __future__ import annotations

import codecs
import heapq
import re

import numpy as np
import regex
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # the sign that stands for a blank in pieces
LONG_WORD = 100
_LATIN = "A-Za-zÀ-ɏ"
_CUTS = [f"[^{SPACE}]{SPACE}", f"[{_LATIN}][^{_LATIN}]"]
_WORDS = [f"{SPACE}*[^{SPACE}{_LATIN}]*[{_LATIN}]*", f"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s).+"]  # by the number of cuts that pieces cross
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6


class CharacterMap:
    """The model's compiled character map: source strings and what they become.

    The map is a double-array trie over UTF-8 bytes, preceded by its size and followed by the
    replacements, each ended by a zero byte. Bits of a trie cell: 0-7 label, 8 has a value,
    9 wide offset, 10-30 offset, 31 the cell is a value.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.cells = np.frombuffer(compiled[4: 4 + size], "<u4").tolist()
        self.targets = compiled[4 + size:]
        starts = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and self._begins(chr(c).encode())] if self.cells else []
        self.candidates = regex.compile("[" + "".join(map(regex.escape, starts)) + "]" if starts else r"(?!)")

    @staticmethod
    def _offset(cell: int) -> int:
        return (cell >> 10) << ((cell & 512) >> 6)

    def _begins(self, character: bytes) -> bool:
        """Whether some source string starts with ``character``."""
        at = self._offset(self.cells[0])
        for byte in character:
            at ^= byte
            cell = self.cells[at] if at < len(self.cells) else 0
            if cell & 0x800000FF != byte:
                return False
            at ^= self._offset(cell)
        return True

    def longest(self, data: bytes, start: int) -> tuple[bytes, int] | None:
        """The replacement of the longest source string at ``start``, and the number of bytes it covers."""
        at, found = self._offset(self.cells[0]), None
        for place in range(start, len(data)):
            at ^= data[place]
            cell = self.cells[at]
            if cell & 0x800000FF != data[place]:
                break
            at ^= self._offset(cell)
            if cell & 256:
                found = self.cells[at] & 0x7FFFFFFF, place + 1 - start
        if found is None:
            return None
        begin, length = found
        return self.targets[begin: self.targets.index(b"\0", begin)], length


class PieceModel:
    """Encodes and decodes texts as the model file asks; keeps the ids of up to ``limit`` words."""

    def __init__(self, definition: bytes, limit: int = 400_000):
        proto = sentencepiece_model_pb2.ModelProto.FromString(definition)
        self.rules, trainer = proto.normalizer_spec, proto.trainer_spec
        kinds = [p.type for p in proto.pieces]
        if trainer.model_type != trainer.BPE or _USER_DEFINED in kinds or trainer.treat_whitespace_as_suffix or _BYTE not in kinds:
            raise ValueError("only BPE models with byte pieces and without user-defined ones are supported")
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.costs = {p.piece: -p.score for p in proto.pieces if p.type == _NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.end = next((i for i, p in enumerate(proto.pieces) if p.piece == trainer.eos_piece), -1)
        surfaces = {_CONTROL: lambda p: "", _UNKNOWN: lambda p: trainer.unk_surface}
        self.surface = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else surfaces.get(p.type, lambda p: p.piece.replace(SPACE, " "))(p).encode()
                        for p in proto.pieces]
        self.opening = np.array([p.type == _NORMAL and p.piece.startswith(SPACE) for p in proto.pieces])
        self.silent = np.array([k == _CONTROL for k in kinds])
        self.sizes = np.array([len(p.piece.encode()) if p.type == _NORMAL else 0 for p in proto.pieces], np.int32)
        self.values = np.array([int(p.piece[3:5], 16) if p.type == _BYTE else 0 for p in proto.pieces], np.uint8)
        # Texts are cut where no piece of the vocabulary has both neighbours: before blanks and after Latin letters.
        crossed = [cut for cut in _CUTS if any(re.search(cut, piece) for piece in self.ids)]
        self.words = re.compile(_WORDS[len(crossed) if crossed != _CUTS[:1] else 2]).findall
        self.code = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.limit: int = limit
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text to merge, and for each of its bytes and its end the byte of ``text`` it comes from."""
        data, at = text.encode(), 0
        parts: list[bytes] = []
        sources: list[np.ndarray] = []
        if self.map.cells:
            offset = last = 0
            for hit in self.map.candidates.finditer(text):
                offset += len(text[last: hit.start()].encode())
                last = hit.start()
                found = self.map.longest(data, offset) if offset >= at else None
                if found:
                    parts += [data[at:offset], found[0]]
                    sources += [np.arange(at, offset, dtype=np.int32), np.full(len(found[0]), offset, np.int32)]
                    at = offset + found[1]
        out = np.frombuffer(b"".join([*parts, data[at:]]), np.uint8)
        source = np.concatenate([*sources, np.arange(at, len(data) + 1, dtype=np.int32)])
        if self.rules.remove_extra_whitespaces:  # of several blanks the first stays, if something precedes it
            keep = (out != 32) | np.append(False, out[:-1] != 32)
            out, source = out[keep], np.append(source[:-1][keep], source[-1])
        if not len(out):
            return "", source[-1:]
        blank = SPACE if self.rules.escape_whitespaces else " "
        front = blank if self.rules.add_dummy_prefix else ""
        clean = front + out.tobytes().decode().replace(" ", blank)
        source = np.concatenate([np.full(len(front.encode()), source[0], np.int32), np.repeat(source[:-1], np.where(out == 32, len(blank.encode()), 1)), source[-1:]])
        if self.rules.remove_extra_whitespaces:
            clean = clean.rstrip(blank)
            source = source[: len(clean.encode()) + 1]
        return clean, source

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of ``text``, and where each piece begins and ends in its UTF-8 bytes."""
        clean, source = self.normalise(text)
        words = self.words(clean)
        try:
            found = b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if len(self.known) > self.limit:
                self.known.clear()
            for word in set(words).difference(self.known):
                self.known[word] = self.merge(word)
            found = b"".join(map(self.known.__getitem__, words))
        ids = np.frombuffer(found, "<i4")
        sizes = self.sizes[ids]
        # The last byte piece of a character stands for all of it, the others for nothing.
        spelled = np.flatnonzero(sizes == 0)
        value = self.values[ids[spelled]]
        for least, most, length in ((0, 0x7F, 1), (0xC0, 0xDF, 2), (0xE0, 0xEF, 3), (0xF0, 0xFF, 4)):
            sizes[spelled[(value >= least) & (value <= most)] + length - 1] = length
        ends = np.cumsum(sizes)
        return ids, source[ends - sizes], source[ends]

    def merge(self, word: str) -> bytes:
        """Merge neighbours of least cost, the leftmost first, until none is a piece; the ids as 32-bit integers."""
        parts = _merge_long(word, self.costs) if len(word) > LONG_WORD else _merge_short(word, self.costs)
        code = self.code
        return b"".join([code[part] if part in code else b"".join([self.bytes[b].to_bytes(4, "little") for b in part.encode()]) for part in parts])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for; bytes that are no UTF-8 become U+FFFD each."""
        silent = self.silent[ids]
        spoken = ids[~silent]
        data = [b"".join([self.surface[i] for i in run.tolist()]) for run in np.split(ids, np.flatnonzero(silent))]
        text = "".join([part.decode(errors="one_by_one") for part in data])
        bare = 0  # leading pieces that are one blank each, which single blanks in front turn into
        while self.rules.remove_extra_whitespaces and bare < len(spoken) and spoken[bare] == self.ids.get(SPACE):
            bare += 1
        marked = self.rules.add_dummy_prefix or self.rules.remove_extra_whitespaces
        return text[bare + 1:] if marked and bare < len(spoken) and self.opening[spoken[bare]] else text[bare:]


def _merge_short(word: str, costs: dict[str, float]) -> list[str]:
    """Looks at all pairs for every merge, which is fastest for a few letters."""
    parts, never = list(word), float("inf")
    pairs = [costs.get(a + b, never) for a, b in zip(word, word[1:])]
    while pairs and (least := min(pairs)) < never:
        i = pairs.index(least)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i < len(pairs):
            pairs[i] = costs.get(parts[i] + parts[i + 1], never)
        if i:
            pairs[i - 1] = costs.get(parts[i - 1] + parts[i], never)
    return parts


def _merge_long(word: str, costs: dict[str, float]) -> list[str]:
    """The same with a queue of pairs, so that time grows with n log n."""
    parts: list[str] = list(word)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue = [(costs[pair], i, pair) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in costs]
    heapq.heapify(queue)
    while queue:
        _, i, pair = heapq.heappop(queue)
        j = after[i]
        if not parts[i] or j == len(parts) or len(parts[i]) + len(parts[j]) != len(pair):
            continue
        parts[i], parts[j], after[i] = pair, "", after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        for left, right in ((i, after[i]), (before[i], i)):
            if left >= 0 and right < len(parts) and (new := parts[left] + parts[right]) in costs:
                heapq.heappush(queue, (costs[new], left, new))
    return [part for part in parts if part]


codecs.register_error("one_by_one", lambda error: ("�", error.start + 1))
