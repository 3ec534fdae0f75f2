"""Token ids of whole texts."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: How byte-level vocabularies stored as ranks split a text before they join bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that may form one token with a space after it.
_OTHER_SPACE = [chr(c) for c in (*range(9, 10), *range(11, 14), *range(28, 32), 0x85, 0xA0, 0x1680,
                                 *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

#: Distinct words whose ids a worker keeps, besides those of the time before.
_KEPT = 150_000
#: Words that are encoded in one call, and the special token that parts them.
_TOGETHER = 200
_MARK = "<|endoftext|>"

#: Signs that often follow a word.
_SIGNS = ".,;:!?"

#: How some tokenizers prepare and part a text: case is dropped, and so is all white space.
_FOLDED = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"}]}
_PARTED = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
        "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}

#: Words that need no preparation but lower case: ASCII and the letters of Latin-1.
_PLAIN = "^[!-~À-ÖØ-öø-ÿ]*$"
#: Where letters end within such a word, a token ends, too.
_LETTERS_END = "([a-zß-öø-ÿ])([!-@\\[-`{-~])", r"\1 \2"

Encode = Callable[[list[str]], list[bytes]]

#: Ids of several strings, one after another, and how many each string has.
Ragged = tuple[np.ndarray, np.ndarray]
_NO_IDS = np.zeros(0, "<u4")


def read_tokenizer(path: str) -> tuple[str, str]:
    """The kind and content of a ``.json`` or ``.tiktoken`` file, to send to the tasks."""
    with open(path, encoding="utf-8") as f:
        return path.rpartition(".")[2], f.read()


def _rank_encoder(content: str) -> Encode:
    """Whole texts to ids, for a vocabulary stored as ranks."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(str.split, content.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [encoding.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes()
                          for t in texts]


class _WordEncoder:
    """Texts to ids, each distinct word run through the tokenizer once.

    Tokenizers join no token across the start of a single space, so a text is cut there.
    Texts with runs of spaces or with rarer white space are encoded whole. Words that occur
    again stay known; those not met for some time are forgotten.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core has a task of its own already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = self._tokenizer.token_to_id(_MARK)
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._signs: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _together(self, words: list[str]) -> list[bytes]:
        """The ids of words that don't hold the mark, found in few calls."""
        groups = [words[i:i + _TOGETHER] for i in range(0, len(words), _TOGETHER)]
        out = []
        for group, ids in zip(groups, self._whole([_MARK.join(group) for group in groups])):
            marks = np.flatnonzero(np.frombuffer(ids, "<u4") == self._mark) * 4
            starts, ends = [0, *(marks + 4).tolist()], [*marks.tolist(), len(ids)]
            if len(starts) != len(group):
                raise ValueError(f"this tokenizer does not keep {_MARK} apart")
            out += [ids[a:b] for a, b in zip(starts, ends)]
        return out

    def _learn(self, words: set[str]) -> None:
        """Make the ids of ``words`` known; signs after a word are tokens of their own."""
        new = words - self._recent.keys()
        ended = {word: core for word in new
                 if (core := word.rstrip(_SIGNS)) != word and core[-1:].isalpha()}
        if ended:
            self._learn(set(ended.values()))
            for word, core in ended.items():
                signs = word[len(core):]
                if signs not in self._signs:
                    self._signs[signs] = self._whole([signs])[0]
                self._recent[word] = self._recent[core] + self._signs[signs]
            new -= ended.keys()
        again = new & self._older.keys()
        self._recent.update((word, self._older[word]) for word in again)
        plain, marked = [], []
        for word in new - again:
            (plain if self._mark is not None and "<|" not in word else marked).append(word)
        self._recent.update(zip(plain, self._together([" " + word for word in plain])))
        self._recent.update(zip(marked, self._whole([" " + word for word in marked])))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self._recent) > _KEPT:
            self._older, self._recent = self._recent, {}
            self._signs.clear()
        whole = [i for i, t in enumerate(texts)
                 if "  " in t or any(space in t for space in _OTHER_SPACE)]
        out = dict(zip(whole, self._whole([texts[i] for i in whole])))
        split = {i: t.split(" ") for i, t in enumerate(texts) if i not in out}
        first = self._whole([parts[0] for parts in split.values()])
        self._learn(set().union(*(parts[1:] for parts in split.values())))
        for (i, parts), start in zip(split.items(), first):
            out[i] = start + b"".join(map(self._recent.__getitem__, parts[1:]))
        return [out[i] for i in range(len(texts))]


def _taken(ids: np.ndarray, counts: np.ndarray, places: np.ndarray) -> Ragged:
    """The ids of the strings at ``places``."""
    starts, counts = (np.cumsum(counts) - counts)[places], counts[places]
    ends = np.cumsum(counts)
    shift = np.repeat(starts - ends + counts, counts)
    return ids[shift + np.arange(len(shift))], counts


def _joined(lists: pa.ListArray, encode: Callable[[pa.Array], Ragged]) -> Ragged:
    """The ids of lists of strings, each distinct string encoded once."""
    found = lists.flatten().dictionary_encode()
    ids, counts = _taken(*encode(found.dictionary), found.indices.to_numpy())
    ends = np.concatenate([[0], np.cumsum(counts)])[lists.offsets.to_numpy()]
    return ids, np.diff(ends)


class _LooseWordEncoder(_WordEncoder):
    """Texts to ids, for tokenizers that drop white space and so encode each word by itself.

    The distinct words of all texts are found by Arrow and encoded once. Plain ones skip the
    tokenizer's costly preparation of text and are only lower-cased.
    """

    def __init__(self, content: str):
        super().__init__(content)
        from tokenizers import Tokenizer

        self._prepared = Tokenizer(self._tokenizer.model)
        self._prepared.pre_tokenizer = self._tokenizer.pre_tokenizer
        vocabulary = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix or ""
        self._size = np.zeros(max(vocabulary.values()) + 1, "int64")  # bytes of text by id
        for token, i in vocabulary.items():
            self._size[i] = len(token.removesuffix(suffix))

    @staticmethod
    def suits(content: str) -> bool:
        """Whether the tokenizer stored as ``content`` is of this kind."""
        settings = json.loads(content)
        return (settings["normalizer"], settings["pre_tokenizer"]) == (_FOLDED, _PARTED) and all(
            token["content"].startswith("<|") and not token["lstrip"] and not token["rstrip"]
            for token in settings["added_tokens"])

    def _parts(self, parts: pa.Array) -> Ragged:
        """The ids of lower-case parts of plain words."""
        texts = parts.to_pylist()
        found = self._prepared.encode_batch_fast(
            [" ".join(texts[i:i + _TOGETHER]) for i in range(0, len(texts), _TOGETHER)])
        ids = np.concatenate([_NO_IDS, *(np.array(e.ids, "<u4") for e in found)])
        ends = np.cumsum(pc.binary_length(parts).to_numpy(), dtype="int64")
        reached = np.cumsum(self._size[ids])
        if ends[-1:].sum() != reached[-1:].sum():
            raise ValueError("the tokens of some words don't add up to their text")
        return ids, np.diff(np.searchsorted(reached, ends, side="right"), prepend=0)

    def _others(self, words: list[str]) -> Ragged:
        """The ids of words that the tokenizer has to prepare."""
        marked = [i for i, word in enumerate(words) if self._mark is None or "<|" in word]
        out = dict(zip(marked, self._whole([words[i] for i in marked])))
        rest = [i for i in range(len(words)) if i not in out]
        out.update(zip(rest, self._together([words[i] for i in rest])))
        found = [out[i] for i in range(len(words))]
        return (np.frombuffer(b"".join(found), "<u4"),
                np.array([len(ids) // 4 for ids in found], "int64"))

    def _words(self, words: pa.Array) -> Ragged:
        """The ids of distinct words."""
        plain = pc.and_not(pc.match_substring_regex(words, _PLAIN),
                           pc.match_substring(words, "<|"))
        parted = pc.replace_substring_regex(pc.utf8_lower(words.filter(plain)), *_LETTERS_END)
        ids, counts = zip(_joined(pc.split_pattern(parted, " "), self._parts),
                          self._others(words.filter(pc.invert(plain)).to_pylist()))
        # back from plain words and others to the order of ``words``
        plain = plain.to_numpy(zero_copy_only=False)
        order = np.argsort(np.argsort(~plain, kind="stable"))
        return _taken(np.concatenate(ids), np.concatenate(counts), order)

    def __call__(self, texts: list[str]) -> list[bytes]:
        ids, counts = _joined(pc.ascii_split_whitespace(pa.array(texts, pa.string())), self._words)
        data, ends = ids.tobytes(), (np.cumsum(counts) * 4).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]


#: Kept by tokenizer, so that the tasks that a worker runs one after another share them.
_ENCODERS: dict[int, Encode] = {}


def _encoder(kind: str, content: str) -> Encode:
    if kind == "tiktoken":
        return _rank_encoder(content)
    return (_LooseWordEncoder if _LooseWordEncoder.suits(content) else _WordEncoder)(content)


def id_bytes(tokenizer: tuple[str, str], *, end: int) -> Encode:
    """A function from texts to their ids, as little-endian unsigned 32-bit numbers.

    The ids are those that the tokenizer gives for the whole text, without added
    special tokens, followed by ``end``.
    """
    kind, content = tokenizer
    key = hash(tokenizer)
    if key not in _ENCODERS:
        _ENCODERS[key] = _encoder(kind, content)
    encode, last = _ENCODERS[key], np.array([end], "<u4").tobytes()
    return lambda texts: [ids + last for ids in encode(texts)]
