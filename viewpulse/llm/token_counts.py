"""Token counts of texts under a lower-casing word BPE vocabulary (a ``tokenizers`` JSON file).

Most words of a corpus are a single token. Which vocabulary strings encode alone as one token is
proved once, before any text is read; words of texts that match are counted directly, and only the
rest are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewpulse.llm.texts import text_slices

# The vocabulary's own split pattern.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Characters for which Python's lower() and split() may differ from the vocabulary's normaliser:
# the separators FS to US, and all from the combining marks on.
UNUSUAL = regex.compile(r"[\x1c-\x1f\u0300-\U0010ffff]")
WORD_END = "</w>"
# Words remembered by one Python worker; the memory starts again when it is full.
REMEMBERED_WORDS = 1_000_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the others are numbered from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


BYTE_LETTERS = byte_letters()


def spelled(text: str) -> str:
    return "".join([BYTE_LETTERS[b] for b in text.encode()])


def proven_single_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings (as spelled in the vocabulary, without the word end) that the merge
    rules turn into exactly one token when they stand alone as a word."""
    words = [w[: -len(WORD_END)] for w in tokenizer.get_vocab(False) if w.endswith(WORD_END)]
    return frozenset(w for w in words if w and len(tokenizer.model.tokenize(w)) == 1)


class TokenCounter:
    def __init__(self, definition: str, single: frozenset[str]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.single = single
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
        self.known: dict[str, int] = {}

    def pre_token(self, spelling: str) -> int:
        return 1 if spelling in self.single else len(self.tokenizer.model.tokenize(spelling))

    def plain(self, text: str) -> int:
        words, known = text.lower().split(), self.known
        if missing := set(words).difference(known):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                missing = set(words)
            for word in missing:
                known[word] = sum(self.pre_token(spelled(p)) for p in PRE_TOKEN.findall(word))
        return sum(map(known.__getitem__, words))

    def unusual(self, text: str) -> int:
        normal = self.tokenizer.normalizer.normalize_str(text)
        return sum(self.pre_token(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def count(self, text: str | None) -> int:
        """Special strings inside a text count as one token each, as the tokenizer treats them."""
        if not text:
            return 0
        parts = self.special.split(text) if "<|" in text else [text]
        return len(parts) - 1 + sum((self.unusual if UNUSUAL.search(p) else self.plain)(p) for p in parts)


@lru_cache(maxsize=2)
def token_counter(definition: str, single: frozenset[str]) -> TokenCounter:
    return TokenCounter(definition, single)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of ``text``, without begin, end or added tokens; 0 for null and empty texts.

    Exactly what the vocabulary's library counts, for vocabularies that lower-case, drop white
    space and mark word ends. The file is read by the Spark driver only; its definition travels
    with the function.
    """
    definition = Path(tokenizer_file).read_text()
    single = proven_single_tokens(Tokenizer.from_str(definition))

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(definition, single)
        for column in columns:
            for texts in text_slices(column):
                yield pa.array([counter.count(t) for t in texts], pa.int64())

    return count(text)
