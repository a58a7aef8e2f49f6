"""Token ids of whole texts with a `tokenizers` vocabulary whose pieces never span white space."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa

from supportlake.llm.texts import Words, words_of

#: Words whose ids one worker remembers; further new words are encoded each time they occur.
REMEMBERED_WORDS = 400_000
#: Words that go to the library as one text.
WORDS_PER_CALL = 64
#: Marks that are split off after a word; an apostrophe is not, as it may start a contraction.
_CLOSING_MARKS = "".join(set(string.punctuation) - {"'"})
_IS_CLOSING_MARK = np.isin(np.arange(256), [ord(mark) for mark in _CLOSING_MARKS])
#: Below this character, lower case and normal form of a letter do not depend on its neighbours.
_LATIN_END = "\u0250"


def vocabulary(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _texts_and_letters(words: Words, chosen: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The chosen words, and how many Latin letters each has before its closing marks, or -1 if it has anything else."""
    if not len(chosen):
        return [], np.zeros(0, np.int64)
    starts, sizes = words.starts[chosen], words.ends[chosen] - words.starts[chosen]
    # All words end to end, each followed by a space.
    firsts = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int(firsts[-1] + sizes[-1] + 1), ord(" "), np.uint8)
    joined[np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = words.data[
        np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    # U+00C0 to U+023F are two bytes each; there, only the signs for times and divided by are no letters, and a
    # capital I with a dot grows in lower case.
    follows = (joined >= 0x80) & (joined < 0xC0)
    pairs = joined[:-1].astype(np.uint16) << 8 | joined[1:]
    letter = ((joined >= ord("a")) & (joined <= ord("z"))) | follows | ((joined >= 0xC3) & (joined <= 0xC8))
    letter[:-1] &= ~np.isin(pairs, [0xC397, 0xC3B7, 0xC4B0])
    mark = _IS_CLOSING_MARK[joined]

    def count(which: np.ndarray) -> np.ndarray:
        return np.add.reduceat(which, firsts, dtype=np.int64)

    after_mark = letter & np.concatenate(([False], mark[:-1]))
    plain = (count(letter) + count(mark) == sizes) & (count(after_mark) == 0)
    letters = count(letter & ~follows)
    return joined[:-1].tobytes().decode().split(" "), np.where(plain & (letters > 0), letters, -1)


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of words it has met.

    The vocabulary folds case, drops white space and never joins characters
    across it, so the ids of a text are those of its words in order. All ids come
    from the `tokenizers` library, once for each distinct word. Plain Latin words
    go there many at a time, past the steps they do not need.
    """

    def __init__(self, vocabulary_json: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.encode_special_tokens = True
        self._plain = Tokenizer.from_str(vocabulary_json)
        self._plain.normalizer = normalizers.Sequence([])
        self._plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        # No word goes there twice, so the library's own memory of words would only cost time.
        self._plain.model._resize_cache(0)
        tokens = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self._ends_word[[number for token, number in tokens.items() if token.endswith("</w>")]] = True
        self._ids: dict[int, bytes] = {}
        self._marks: dict[str, bytes] = {"": b""}

    def _whole(self, text: str) -> bytes:
        return np.asarray(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_words(self, words: list[str], letters: np.ndarray) -> list[bytes]:
        """Ids of each word; ``letters`` is the number of Latin letters before its closing marks, or -1 for other words."""
        plain = letters >= 0
        places = np.flatnonzero(plain).tolist()
        cores = [words[place][:n].lower() for place, n in zip(places, letters[plain].tolist())]
        marks = [words[place][len(core):] for place, core in zip(places, cores)]
        found = [b""] * len(words)
        for place in np.flatnonzero(~plain).tolist():
            lower = words[place].lower()
            core = lower.rstrip(_CLOSING_MARKS)
            if core.isalpha() and max(core) < _LATIN_END:
                places.append(place)
                cores.append(core)
                marks.append(lower[len(core):])
            else:
                found[place] = self._whole(words[place])
        if len(self._marks) > 4 * WORDS_PER_CALL:
            self._marks = {"": b""}
        for end in set(marks) - self._marks.keys():
            self._marks[end] = self._whole(end)
        distinct, ids_of = list(set(cores)), {}
        for low in range(0, len(distinct), WORDS_PER_CALL):
            some = distinct[low:low + WORDS_PER_CALL]
            ids = np.asarray(self._plain.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            data, ends = ids.tobytes(), (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
            ids_of.update(zip(some, map(data.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        for place, core, end in zip(places, cores, marks):
            found[place] = ids_of[core] + self._marks[end]
        return found

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers, without special tokens; null counts as empty."""
        words = words_of(texts)
        hashes, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = hashes.tolist()
        rows = list(map(self._ids.get, keys))
        new = [place for place, row in enumerate(rows) if row is None]
        for place, row in zip(new, self._encode_words(*_texts_and_letters(words, example[new]))):
            rows[place] = row
            if len(self._ids) < REMEMBERED_WORDS:
                self._ids[keys[place]] = row
        ids = np.frombuffer(b"".join(rows), "<u4")
        sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
        # Copy every word's ids from its one row to its place in the text.
        sizes_here = sizes[which]
        ends = np.cumsum(sizes_here)
        shift = (np.cumsum(sizes) - sizes)[which] - (ends - sizes_here)
        placed = ids[np.repeat(shift, sizes_here) + np.arange(ends[-1] if len(ends) else 0)]
        return np.split(placed, np.concatenate(([0], ends))[words.first[1:-1]]) if len(texts) else []


def remembered_tokenizer(shared: dict) -> WordTokenizer:
    """The tokenizer of this worker, with the words it has met in earlier tasks.

    ``shared`` is the value of a broadcast dictionary with the vocabulary; a worker keeps it between tasks.
    """
    if "tokenizer" not in shared:
        shared["tokenizer"] = WordTokenizer(shared["vocabulary"])
    return shared["tokenizer"]
