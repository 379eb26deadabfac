"""Token counts of texts under a byte-level BPE tokenizer, without encoding most of them.

Before any text is read, every string of the vocabulary is encoded by itself;
those that come out as one token are kept. A pre-token that is such a string
counts 1, and merges run only for the others. What stands between two blanks is
looked up as a whole first, since most words come again and again.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epistats.llm.text import text_udf

# Strings whose counts a task remembers; then it starts anew.
MEMORY = 400_000
# A blank within white space or at its end: there, pre-tokens don't end at every blank.
_WIDE = re.compile(r"\s (?:\s|\Z)")


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary's strings that the merges make one token of."""
    return frozenset(s for s in tokenizer.get_vocab(with_added_tokens=False) if len(tokenizer.model.tokenize(s)) == 1)


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, definition: str, whole: frozenset[str]):
        tokenizer = Tokenizer.from_str(definition)
        self.split, self.merge, self.whole = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize, whole
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.after_blank: dict[str, int] = {}

    def _encoded(self, text: str) -> int:
        return sum(1 if s in self.whole else len(self.merge(s)) for s, _ in self.split(text))

    def _plain(self, text: str) -> int:
        if _WIDE.search(text):
            return self._encoded(text)
        first, *rest = text.split(" ")
        known, total = self.after_blank, self._encoded(first) if first else 0
        try:
            return total + sum(map(known.__getitem__, rest))
        except KeyError:
            pass
        for word in rest:
            n = known.get(word)
            if n is None:
                if len(known) >= MEMORY:
                    known.clear()
                n = self._encoded(" " + word)
                if len(word) < 64:
                    known[word] = n
            total += n
        return total

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        texts = self.special.split(text)
        return len(texts) - 1 + sum(map(self._plain, texts))


def _supported(definition: str) -> None:
    d = json.loads(definition)
    pre = d.get("pre_tokenizer") or {}
    strips = any(t[k] for t in d.get("added_tokens", ()) for k in ("single_word", "lstrip", "rstrip"))
    if d.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True) or d["model"].get("type") != "BPE" or d["model"].get("dropout") or strips:
        raise ValueError("only byte-level BPE tokenizers without normalizer, prefix blank or stripping special tokens are supported")


def token_counter(spark: SparkSession, tokenizer_file: str):
    """A function of a text column that gives its number of tokens (bigint), without begin, end or added special tokens.

    ``tokenizer_file`` is a JSON file of the tokenizers library that holds a
    byte-level BPE. Special strings inside texts count as one token, as the
    library has it by default. NULL and empty texts have 0 tokens. Texts are
    counted whole, however long. The definition is read here once and sent to
    the tasks, about 3 MB.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    _supported(definition)
    sent = spark.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def make():
        counter = TokenCounter(*sent.value)
        return lambda texts: pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64())

    def counts(text: Column | str) -> Column:
        return text_udf(make, "long")(F.col(text) if isinstance(text, str) else text)

    return counts
