"""Secrets in text: pattern matches, and values near credential words that would be hard to guess.

Three patterns find assignments, access keys and long hexadecimal runs.  Other values that stand in a credential
context, such as ``passphrase is ...``, are judged by the cheapest way to guess them: a dynamic program splits the
value into common words, dates, repeats, keyboard walks and brute-force characters, and sums the guesses of the
cheapest split.  Only values that cost many guesses are secrets, so ``password is required`` is not.

A guesser knows the most used passwords and the frequent words of the scanned texts themselves, in any language.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from math import log10

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm.texts import WordCache, read_table, releasing

KEYWORDS = ("pass", "pwd", "secret", "token", "credential", "bearer", "private", "api")
#: Maps UTF-8 bytes to x for lower-case hexadecimal digits and to a space for all others.
HEX_MAP = bytes(120 if chr(i) in "0123456789abcdef" else 32 for i in range(256))
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|bearer|private[ _-]?key|api[ _-]?key)"""
                     r"""["']?(?:\x20{0,8}(?:[:=]|=>|:=)\x20{0,8}|(\x20is\x20))["'`]?([^\s"'`<>]{8,})""", re.ASCII | re.IGNORECASE)
BEARER = re.compile(r"""(authorization["']?\x20{0,8}[:=]\x20{0,8}["']?)?bearer\x20{1,8}([^\s"'`<>]{8,})""", re.ASCII | re.IGNORECASE)
QUERY_NAME = re.compile(r"[?&][\w.-]{0,40}$", re.ASCII)
NEXT_PARAMETER = re.compile(r"&[\w.%-]+=", re.ASCII)
CLOSING = ".,;:)]}"
#: The most used passwords and password words, most frequent first; a guesser tries them in this order.
COMMON_WORDS = """password qwerty admin welcome letmein login iloveyou dragon monkey master sunshine princess football
baseball shadow superman batman trustno hello freedom whatever michael jordan jennifer hunter buster soccer hockey
killer george charlie andrew thomas summer winter spring autumn secret pass word test guest user root default changeme
access love money computer internet server system service private public account email required missing invalid
expired unknown optional empty none null true false here your this that the and for with example sample demo value
string text name number company office house tiger flower orange banana cookie pepper ginger silver golden purple
yellow green black white red blue star angel baby lucky magic power king queen""".split()
CORPUS_WORDS, RAREST_WORD = 20_000, 10_000
LEAST_LETTERS, MOST_LETTERS = 4, 14  # of a word learned from texts
#: A word that speaks of credentials and the two words after it, which may be a secret that many copies of a text repeat.
NEAR_SECRETS = r"(?i)(?:pass|pwd|secret|token|credential|bearer|key)\S*(?:\s+\S+){0,2}"
LEET = str.maketrans("013457@$!", "oleastasi")
WALKS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb6yhn7ujm")
NEXT_KEYS = {pair for row in WALKS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                  r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")


def _brute(char: str) -> float:
    return log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


class Guesser:
    """Prices values by what it costs to guess them, with the common passwords and ``words``, most frequent first."""

    def __init__(self, words: Sequence[str] = ()):
        self.ranks = {word: rank for rank, word in reversed(list(enumerate([*COMMON_WORDS, *words], 1)))}
        self.longest = max(map(len, self.ranks))
        self.costs = WordCache(self._cheapest_split)

    def cost(self, value: str) -> float:
        """Decimal logarithm of the guesses that the cheapest split of ``value`` takes.

        The split is over the whole value, whatever its length.  Each further segment doubles the guesses, for the
        ways to combine segments.
        """
        return self.costs[value]

    def _word_cost(self, piece: str) -> float | None:
        """Guesses for a known word, with capitals and digits or signs in place of letters tried too."""
        lower = piece.lower()
        plain = lower.translate(LEET)
        rank = self.ranks.get(lower) or self.ranks.get(plain)
        if rank is None:
            return None
        cost = log10(rank + 1) + (0 if lower == plain or lower in self.ranks else log10(4))
        return cost + (0 if piece == lower else log10(2) if piece == piece.upper() or piece == piece.capitalize() else log10(2) * len(piece))

    def _cheapest_split(self, value: str) -> float:
        n, lower = len(value), value.lower()
        spans: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]  # by end: start and cost
        for start in range(n):
            for end in range(start + 3, min(n, start + self.longest) + 1):
                if (cost := self._word_cost(value[start:end])) is not None:
                    spans[end].append((start, cost))
            if match := DATE.match(value, start):
                spans[match.end()].append((start, log10(200) if match.end() - start == 4 else log10(200 * 365 * 4)))
        for linked, choices in ((lambda a, b: a == b, 95), (lambda a, b: (a, b) in NEXT_KEYS, 47 * 2)):
            start = 0
            for at in range(1, n + 1):
                if at == n or not linked(lower[at - 1], lower[at]):
                    if at - start >= 3:
                        spans[at].append((start, log10(choices * (at - start))))
                    start = at
        for match in re.finditer(r"(.{2,16}?)\1+", value):
            unit = match[1]
            spans[match.end()].append((match.start(), sum(map(_brute, unit)) + log10(len(match[0]) // len(unit))))
        best = [0.0] + [float("inf")] * n
        for end in range(1, n + 1):
            best[end] = best[end - 1] + _brute(value[end - 1])
            for start, cost in spans[end]:
                best[end] = min(best[end], best[start] + cost + (log10(2) if start else 0))
        return best[n]


def _is_prose(value: str) -> bool:
    """Whether a value looks like a word of a sentence, as in ``bearer certificates``."""
    parts = re.split("[-/\u2019]", value.strip(CLOSING + "(!?"))
    return all(part.isalpha() and (part.isupper() or part[1:] == part[1:].lower()) for part in parts)


def _credential_values(text: str, has_bearer: bool) -> Iterator[tuple[int, int]]:
    """Start and end of each value in a credential context.  After "is" and "bearer", plain words are part of a sentence.

    A value reaches to the next space or quote; in the query of a web address it ends before the next parameter.
    """
    for match in CONTEXT.finditer(text):
        if match[1] and _is_prose(match[2]):  # as in "the password is incorrect"
            continue
        start, end = match.span(2)
        if QUERY_NAME.search(text[max(0, match.start() - 41):match.start()]) and (following := NEXT_PARAMETER.search(text, start, end)):
            end = following.start()
        yield start, end
    for match in BEARER.finditer(text) if has_bearer else ():
        if match[1] or not _is_prose(match[2]):
            yield match.span(2)


def find_spans(text: str, guesser: Guesser, least_cost: float = 10.0) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start; ends are exclusive, positions are code points.

    ``guess`` spans cover a whole value whose cheapest guess takes at least ``10 ** least_cost`` tries.  A value that
    another span covers has none; closing marks after it do not count as a part left over.
    """
    raw = text.encode("utf-8", "replace")
    lower = raw.lower()
    in_context = any(word.encode() in lower for word in KEYWORDS)  # plain searches spare most texts the patterns
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if in_context else []
    if b"AKIA" in raw:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if b"x" * 24 in raw.translate(HEX_MAP):
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    for start, end in _credential_values(text, b"bearer" in lower) if in_context else ():
        last = start + len(text[start:end].rstrip(CLOSING))
        if not any(a <= start and last <= b for _, a, b in found) and guesser.cost(text[start:end]) >= least_cost:
            found.append(("guess", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


FOUND = "n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string"


def frequent_words(docs: DataFrame, most: int = CORPUS_WORDS) -> list[str]:
    """The words of letters alone that most texts hold, most frequent first, without what stands near credential words.

    A word must be in one of ``RAREST_WORD`` texts and in two at least, so few are ranked however many texts there are.
    """
    least = max(2, docs.count() // RAREST_WORD)
    words = F.array_distinct(F.split(F.lower(F.regexp_replace("text", NEAR_SECRETS, " ")), r"[\s.,;:!?]+"))
    return [row.word for row in docs.select(F.explode(words).alias("word"))
            .where(F.length("word").between(LEAST_LETTERS, MOST_LETTERS) & F.col("word").rlike(r"^\p{L}+$"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(most).collect()]


def _scan(texts: pd.Series, guesser: Guesser) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = find_spans(text or "", guesser)
        kinds = [kind for kind, _, _ in spans]
        base = joined([span for span in spans if span[0] != "guess"])
        rows.append((*map(kinds.count, KINDS), hashlib.sha256(base.encode()).hexdigest(), joined(spans)))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_guess", "base_sha256", "spans"])


def redact(text: str, guesser: Guesser) -> str:
    """``text`` with ``[secret]`` in place of each secret; overlapping spans become one."""
    out, done = [], 0
    for _, start, end in find_spans(text, guesser):
        if start >= done:
            out += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Counts and spans of the secrets in every text; a missing text has none.  Repeated rows stay repeated."""
    words = frequent_words(docs)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        guesser = Guesser(words)
        for texts in batches:
            yield _scan(texts, guesser)

    return docs.select("doc_id", F.pandas_udf(releasing(scan), FOUND)("text").alias("found")).select("doc_id", "found.*")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[secret]``; missing stays missing."""
    words = frequent_words(docs)

    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        guesser = Guesser(words)
        for texts in batches:
            yield texts.map(lambda text: redact(text, guesser), na_action="ignore")

    return docs.withColumn("text", F.pandas_udf(releasing(redacted), "string")("text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document of the ``documents`` table."""
    return scan_secrets(read_table(spark, folder, "documents"))
