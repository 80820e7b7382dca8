"""Quality rules that clean a text line by line before they judge it.

Web pages mix prose with menus, notices and noise. Each line is therefore tested
alone: its punctuation, signs of navigation, and phrases of page furniture.
Lines that fail are removed. A text is rejected if the removed lines hold too
large a share of its words, or if the whole text is too short or too repetitive.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from ratewise.llm.texts import with_text_columns

SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 10
WINDOW = 5
# Percent of a text's words that may lie in repeated windows.
MOST_REPEATED = 20
# Share of a text's words that its failing lines may hold.
MOST_LOST = 0.5

RULES = ("boilerplate", "navigation", "symbols", "capitals", "no_marks")

_SPACE = b" \t\n\r\x0b\x0c"
_SPACE_AND_CONTINUATIONS = _SPACE + bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))
# Marks that end a sentence, quotes and brackets that may follow them, and the colon or comma of a broken line.
_END_MARKS = tuple(mark.encode() for mark in ".!?:;,\"')]}…”’»。！？：；」』）।؟۔")
_SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?。！？")
_SEPARATORS = frozenset(mark.encode() for mark in ("|", ">", "»", "›", "•", "·", "/", "→"))
# Phrases of page furniture. A line fails if it has one and is short: prose may mention them.
_FURNITURE = re.compile(
    rb"accept (?:all )?cookies|uses cookies|cookie (?:policy|settings)|privacy policy|terms of (?:use|service)"
    rb"|all rights reserved|enable javascript|javascript is (?:disabled|required)|lorem ipsum|skip to (?:main )?content"
    rb"|click here|read more|sign (?:in|up)\b|log ?in\b|subscribe (?:to|now)|newsletter|share (?:this|on)\b|follow us"
    rb"|back to top|page not found|add to (?:cart|basket)", re.IGNORECASE)
_FURNITURE_WORDS = 25
_UNMARKED_WORDS = 4


def failed_rule(line: bytes, words: list[bytes]) -> str | None:
    """The first rule that a line with ``words`` breaks, or None.

    - ``boilerplate``: up to 25 words with a phrase of page furniture;
    - ``navigation``: at least two words, a quarter or more of all, are separators such as ``|``;
    - ``symbols``: more than one of ``# * $ % & | < >`` for each three words, at least three;
    - ``capitals``: five words or more whose Latin letters are capitals by four fifths;
    - ``no_marks``: four words or more, with a mark behind neither the last word nor a sentence before it.
    """
    n = len(words)
    if n <= _FURNITURE_WORDS and _FURNITURE.search(line):
        return "boilerplate"
    separators = sum(map(_SEPARATORS.__contains__, words))
    if separators >= 2 and 4 * separators >= n:
        return "navigation"
    symbols = len(line) - len(line.translate(None, SYMBOLS))
    if symbols >= 3 and 3 * symbols > n:
        return "symbols"
    if n >= 5:
        letters = len(line) - len(line.translate(None, _LETTERS))
        if 5 * (len(line) - len(line.translate(None, _CAPITALS))) >= 4 * letters > 0:
            return "capitals"
    # Prose that breaks off has ended a sentence before.
    if n >= _UNMARKED_WORDS and not words[-1].endswith(_END_MARKS) and not any(w.endswith(_SENTENCE_ENDS) for w in words):
        return "no_marks"
    return None


def repeated_words(texts: list[list[bytes]]) -> np.ndarray:
    """For each text, its words that lie in a window of five consecutive words found twice or more in it."""
    lengths = np.array([len(words) for words in texts], dtype=np.int64)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    total = int(begins[-1])
    places = total - WINDOW + 1
    if places < 1:
        return np.zeros(len(texts), dtype=np.int64)
    hashes = np.empty(total, dtype=np.int64)
    for words, begin in zip(texts, begins):
        hashes[begin:begin + len(words)] = np.fromiter(map(hash, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(texts)), lengths)
    inside = np.flatnonzero(owner[:places] == owner[WINDOW - 1:])
    # 64-bit codes of the windows; that of the text keeps equal windows of two texts apart.
    code = owner[inside].astype(np.uint64) + np.uint64(1)
    for i in range(WINDOW):
        code = (code ^ (code >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[inside + i].view(np.uint64)
    order = np.argsort(code)
    same = code[order][1:] == code[order][:-1]
    again = np.zeros(len(code), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(total + 1, dtype=np.int64)
    edges[inside[again]] += 1
    edges[inside[again] + WINDOW] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return covered[begins[1:]] - covered[begins[:-1]]


def clean_lines(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` plus statistics of each whole text, its cleaned form and the verdict.

    - ``n_words``, ``word_chars``, ``n_symbols``: words between white space, their characters, and all symbols;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words in windows of five that the text repeats;
    - ``failed_lines``: the words that each rule of ``RULES`` removed, in that order;
    - ``cleaned``: the text without failing lines; null for a null text, and absent without ``keep_text``, as ``text`` is;
    - ``base_failed``: fewer than ten words, or more than a fifth of them repeated;
    - ``kept``: neither that, nor were more than half of the words removed.

    Null and empty texts have no words and are not kept. Columns of ``docs`` with these names are replaced.
    """
    def setup():
        def judge(texts: list[bytes | None]) -> list:
            present = [t or b"" for t in texts]
            all_words = [t.split() for t in present]
            rows = []
            for raw, words, repeated in zip(present, all_words, repeated_words(all_words).tolist()):
                lines, seen, full, kept = raw.split(b"\n"), set(), 0, []
                removed = dict.fromkeys(RULES, 0)
                for line in lines:
                    of_line = line.split()
                    if of_line:
                        full += 1
                        seen.add(line)
                        rule = failed_rule(line, of_line)
                        if rule:
                            removed[rule] += len(of_line)
                            continue
                    kept.append(line)
                n, lost = len(words), sum(removed.values())
                failed = n < FEWEST_WORDS or 100 * repeated > MOST_REPEATED * n
                rows.append((n, len(raw.translate(None, _SPACE_AND_CONTINUATIONS)),
                             len(raw) - len(raw.translate(None, SYMBOLS)), full - len(seen), repeated,
                             list(removed.values()), failed, not failed and lost <= MOST_LOST * n)
                            + ((b"\n".join(kept).decode(),) if keep_text else ()))
            columns = list(map(list, zip(*rows)))
            if keep_text:
                columns[-1] = [None if t is None else c for t, c in zip(texts, columns[-1])]
            return columns
        return judge

    return with_text_columns(docs, text, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                             "n_repeat_words bigint, failed_lines array<bigint>, base_failed boolean, kept boolean"
                             + (", cleaned string" if keep_text else ""), setup, keep_text)
