"""One interface to the `tokenizers` and `sentencepiece` libraries: counts and boundaries."""

import json
import os
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starlane.llm import arrays

# A task remembers the token counts of this many words, which takes about 60 MB.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED_WORD = 40
_WORDS_PER_CALL = 4096

# Unicode white space. The byte-level split always cuts where it follows anything else.
_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
)
_WHOLE_WORDS = re.compile(f"(?s)(?<=[^{_SPACE}])[{_SPACE}].*[^{_SPACE}](?=[{_SPACE}])")

# No UTF-8 text holds this byte, so it can mark the places to cut at.
_CUT = b"\xff"

# Such a word is a single pre-token, which the model spells as it is but for the blank.
_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_MODEL_BLANK = "Ġ"


class TokenBoundaries(NamedTuple):
    """A text's token count; where its pre-tokens start, and how many tokens come before each."""

    n_tokens: int
    starts: np.ndarray
    tokens_before: np.ndarray


class JsonEncoder:
    """A tokenizer of the `tokenizers` library, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        added = [token["content"] for token in settings["added_tokens"]]
        # How far before the end of a chunk a cut can still change the pre-tokens.
        self.lookahead = 8 + max(map(len, added), default=0)
        self._word_counts = {} if _encodes_word_by_word(settings) else None
        self._added_bytes = set("".join(added).encode())
        self._adds_plain_words = any(map(_PLAIN_WORD.fullmatch, added))

    def boundaries(self, text: str, unneeded: range = range(0)) -> TokenBoundaries:
        """Whole words at `unneeded` positions are only counted, and their boundaries left out."""
        middle = _WHOLE_WORDS.search(text, unneeded.start, unneeded.stop)
        if middle is None or self._word_counts is None:
            return self._all_boundaries(text)
        start, end = middle.span()
        n_tokens, starts, tokens_before = self._all_boundaries(
            text[:start] + text[end:]
        )
        (skipped,), after = self.count([middle.group()]), starts >= start
        return TokenBoundaries(
            n_tokens + skipped,
            starts + after * (end - start),
            tokens_before + after * skipped,
        )

    def _all_boundaries(self, text: str) -> TokenBoundaries:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        firsts = arrays.run_offsets(np.array(encoding.word_ids))[:-1]
        starts = np.array([start for start, _ in encoding.offsets], np.int64)
        return TokenBoundaries(len(encoding), starts[firsts], firsts)

    def count(self, texts: list[str]) -> list[int]:
        if (known := self._word_counts) is None:
            return [self._count_each([text])[0] for text in texts]
        words = _split_into_words(texts, self._added_bytes)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        counts = np.array([known.get(word, -1) for word in distinct], np.int64)
        new = np.flatnonzero(counts < 0)
        for start in range(0, len(new), _WORDS_PER_CALL):
            batch = new[start : start + _WORDS_PER_CALL]
            counts[batch] = self._learn(distinct[batch].tolist())
        return arrays.segment_sums(
            counts[coded.indices], words.offsets.to_numpy()
        ).tolist()

    def _learn(self, words: list[str]) -> list[int]:
        """Count the tokens of new words, and remember the short ones while there is room."""
        # Splitting a word and tracking its offsets cost the library more than its model does.
        tokenize = self._tokenizer.model.tokenize
        plain = [] if self._adds_plain_words else filter(_PLAIN_WORD.fullmatch, words)
        counts = {
            word: len(tokenize(word.replace(" ", _MODEL_BLANK))) for word in plain
        }
        others = [word for word in words if word not in counts]
        counts.update(zip(others, self._count_each(others), strict=True))
        short = [word for word in words if len(word) <= LONGEST_REMEMBERED_WORD]
        room = REMEMBERED_WORDS - len(self._word_counts)
        self._word_counts.update((word, counts[word]) for word in short[:room])
        return [counts[word] for word in words]

    def _count_each(self, texts: list[str]) -> list[int]:
        # A task has one core, but the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


class SentencePieceEncoder:
    """A model of the `sentencepiece` library. Its pre-tokens start where white space does."""

    lookahead = 8

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        self._splits_at_spaces = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def boundaries(self, text: str, unneeded: range = range(0)) -> TokenBoundaries:
        """The model encodes the whole text anyway, so `unneeded` boundaries are given too."""
        encoding = self._model.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"]
        firsts = [
            i
            for i in range(1, len(pieces))
            if self._splits_at_spaces
            and pieces[i][0] == "▁"
            and pieces[i - 1][-1] != "▁"
        ]
        starts = [encoding["offsets"][i][0] for i in firsts]
        return TokenBoundaries(
            len(pieces), np.array(starts, np.int64), np.array(firsts, np.int64)
        )

    def count(self, texts: list[str]) -> list[int]:
        return [len(self._model.encode(text)) for text in texts]


def load_encoder(path: str) -> JsonEncoder | SentencePieceEncoder:
    """Read a tokenizer file, of the kind that its suffix tells."""
    file = Path(path)
    if file.suffix == ".json":
        return JsonEncoder(file.read_text(encoding="utf-8"))
    if file.suffix == ".model":
        return SentencePieceEncoder(file.read_bytes())
    raise ValueError(f"{path} is neither a .json nor a .model tokenizer")


def _split_into_words(texts: list[str], added_bytes: set[int]) -> pa.ListArray:
    """Cut each text, in UTF-8, at places where the byte-level split always cuts.

    Those are before a run of white space, and between an ASCII letter or digit and an ASCII sign
    that is in no added token. So a word is the same whatever punctuation follows it.
    """
    added = b"".join(rb"\x%02x" % value for value in added_bytes)
    before_sign = rb"([A-Za-z0-9])([^\w\s\x80-\xff%b])" % added
    rare_space = "|".join(_SPACE.replace(" ", "")).encode()
    marked = pa.array(texts, pa.large_binary())
    marked = pc.replace_substring_regex(marked, before_sign, rb"\1%b\2" % _CUT)
    # Blanks are too frequent for a regex, so all white space is marked and runs are then rejoined.
    marked = pc.replace_substring(marked, b" ", _CUT + b" ")
    marked = pc.replace_substring_regex(marked, rare_space, _CUT + rb"\0")
    marked = pc.replace_substring_regex(
        marked, rb"( |%b)%b" % (rare_space, _CUT), rb"\1"
    )
    return pc.split_pattern(marked, _CUT)


def _encodes_word_by_word(settings: dict) -> bool:
    """Whether a text's tokens are those of its words, each taken with the white space before it."""
    split = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split["add_prefix_space"]
        and not any(
            token["rstrip"] or re.search(f"[{_SPACE}]", token["content"])
            for token in settings["added_tokens"]
        )
    )
