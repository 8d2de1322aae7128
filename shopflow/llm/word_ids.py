"""Token ids of many texts at once, for which each distinct word is tokenized once.

Byte-pair vocabularies never join bytes across the start of white space, nor a letter or
digit with a sign after it.  Texts are cut there, equal words are found by Arrow, and
the ids of the texts are put together from those of their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Words that are remembered before the table starts anew, and the most characters of such a word.
KNOWN_WORDS = 700_000
KNOWN_LENGTH = 100


def _is_one_of(signs: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(signs, np.uint8))


BLANK = _is_one_of(b" \t\n\x0b\x0c\r")
SIGN = _is_one_of(b"!\"#$%&'()*+,-./:;=?@")
ALPHANUMERIC = _is_one_of(bytes(byte for byte in range(128) if chr(byte).isalnum()))
#: The blank in byte-level vocabularies.
BLANK_SIGN = "\u0120"
#: First bytes of the two and three bytes long characters among which there is more white space.
SPACE_OF_TWO, SPACE_OF_THREE = _is_one_of(b"\xc2"), _is_one_of(b"\xe1\xe2\xe3")


def word_starts(data: np.ndarray) -> np.ndarray:
    """Whether UTF-8 bytes can be cut before each of them without a change of their ids."""
    starts = np.zeros(len(data), bool)
    blank = BLANK[data]
    starts[1:] = blank[1:] & ~blank[:-1] | SIGN[data[1:]] & ALPHANUMERIC[data[:-1]]
    # Other white space belongs together with the blanks after it.
    starts[2:] &= ~SPACE_OF_TWO[data[:-2]] | (data[1:-1] < 128)
    starts[3:] &= ~SPACE_OF_THREE[data[:-3]]
    return starts


class WordIds:
    """Token ids of texts as little-endian 32-bit numbers.

    ``alike`` is a translation table of bytes which the vocabulary does not tell apart.
    """

    def __init__(self, vocabulary: str, alike: bytes | None = None):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.alike = alike
        # Words of letters are told apart by the mark that tokens bear at a word's end or for the blank before it.
        self.suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self.marked[[at for token, at in vocabulary.items() if (token.endswith(self.suffix) if self.suffix else token[0] == BLANK_SIGN)]] = True
        self.known: dict[str, bytes] = {}

    def _new_ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words; those of a blank and letters are tokenized as one text, which costs less than a call for each."""
        joined = [at for at, word in enumerate(words) if word[0] == " " and word[1:].lower().isalpha()]
        others = sorted(set(range(len(words))).difference(joined))
        texts = ["".join([words[at] for at in joined]), *(words[at] for at in others)]
        first, *rest = [np.array(encoded.ids, "<u4") for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        edges = np.flatnonzero(self.marked[first]) + bool(self.suffix)
        edges = [0, *edges.tolist()] if self.suffix else [*edges.tolist(), len(first)]
        if len(edges) != len(joined) + 1:  # some letters are signs to this vocabulary
            return [np.array(encoded.ids, "<u4").tobytes() for encoded in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        found, data = [b""] * len(words), first.tobytes()
        for at, start, end in zip(joined, edges, edges[1:]):
            found[at] = data[4 * start : 4 * end]
        for at, ids in zip(others, rest):
            found[at] = ids.tobytes()
        return found

    def _word_ids(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [at for at, ids in enumerate(found) if ids is None]
        for at, ids in zip(new, self._new_ids([words[at] for at in new])):
            found[at] = ids
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.known.update((words[at], found[at]) for at in new if len(words[at]) <= KNOWN_LENGTH)
        return found

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        plain = [text.encode() for text in texts]
        folded = [text.translate(self.alike) for text in plain]
        # A special token also cuts the text around it, so such a text is tokenized whole.
        whole = [any(token in text for token in self.special) for text in folded]
        data = b"".join(text if as_is else other for text, other, as_is in zip(plain, folded, whole))
        if not data:
            return [b""] * len(texts)
        edges = np.cumsum([0, *map(len, plain)])
        starts = word_starts(np.frombuffer(data, np.uint8))
        for at in np.flatnonzero(whole):
            starts[edges[at] : edges[at + 1]] = False
        starts[edges[:-1][edges[:-1] < len(data)]] = True
        starts = np.append(np.flatnonzero(starts), len(data))
        words = pa.Array.from_buffers(pa.large_utf8(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        found = self._word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        which = words.indices.to_numpy()
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ends = np.append(0, np.cumsum(sizes[which]))
        # Each word's ids are read from where its first copy has them.
        shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = np.frombuffer(b"".join(found), "<u4")[np.arange(ends[-1]) + np.repeat(shift, sizes[which])].tobytes()
        cuts = (4 * ends[np.searchsorted(starts, edges)]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]
