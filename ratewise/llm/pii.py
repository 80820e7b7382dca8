"""Personal data in texts: fixed patterns, and a semi-Markov random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual forms. A semi-Markov conditional random field looks at
the same places again. It scores whole candidate spans by features of the span
(digit groups, separators, checksum, surroundings), and dynamic programming
chooses boundaries and kinds together. It learns from the pattern matches of a
sample and from rewritten forms of them, such as a phone number without its
country code, and adds what it finds outside the pattern matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.texts import with_text_columns

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARS = 20_000
SAMPLE_PLACES = 200
MAX_ATOMS = 14
BLOCK_ATOMS = 2_048
STEPS = 60
RIDGE = 0.02

# Numbers of other kinds, as examples of what is no personal data.
OTHER_NUMBERS = (
    "2023-04-05 06:07:08", "on 2021-11-30 10 people came", "05.04.2023 17:30", "4/5/2023, 10:15", "20230405 060708",
    "from 1998 to 2003", "1914 1918 1939 1945", "the years 2001 2002 2003 2004 2005", "1999, 2000, 2001 and 2004",
    "48.8566 2.3522", "lat 40.7128 lon -74.0060", "51.5074, -0.1278", "3.14159265358979", "0.123456789012",
    "40.7128 74.0062", "48.85661 2.35226", "at 35.6762 139.6501", "59.9139 10.7522, 60.3913 5.3226",
    "10 20 30 40 50 60 70", "22 23 24 25 26 27", "5 000 000 000", "100 200 300 400 500", "1,234,567.89", "12 000 000", "1 000 000 000", "1.5 2.25 3.125 4.0625",
    "version 10.15.7-1234", "pages 123-145 and 1021-1034", "see 12.3.4 and 12.3.5", "ISBN 978-3-12-732320-7",
    "12 34 56 78 90 11 22", "id 100200300", "no. 4711-0815", "7 8 9 10 11 12 13 14", "16:9 4:3 21:9")

Span = tuple[int, int, str]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts at the first digit of a run, because matches end at the last one.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?: ?[0-9]|-[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_RUNS = re.compile(r"[0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT_RUNS.findall(text))


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done, "email"
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and then in the order of ``KINDS``.

    IP parts are at most 255, cards have 12 to 19 digits and a right checksum,
    phone numbers start with + and have 9 to 15 digits. Kinds may overlap.
    """
    found = list(_emails(text))
    if "." in text:
        found += [(*m.span(), "ip") for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


_SEED = re.compile(r"[0-9@]")
_CHUNK = re.compile(r"\S+")
# East Asian characters, which stand beside numbers without a blank.
_UNSPACED = r"\u2e80-\U0003ffff"
_ATOMS = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]+|.", re.DOTALL)
_FIRST_UNSPACED = 0x2e80


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches that can hold personal data: runs of neighbouring chunks with a digit or an @, whatever their length."""
    done, seed = 0, _SEED.search(text)
    while seed:
        start = seed.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        end = _CHUNK.match(text, seed.start()).end()
        while text[end:end + 1] == " " and (more := _CHUNK.match(text, end + 1)) and _SEED.search(text, end + 1, more.end()):
            end = more.end()
        yield start, end
        done, seed = end, _SEED.search(text, end)


FEATURES = (
    "any", "at sign", "letters", "one at sign and a domain", "under 7 digits", "7 or 8 digits", "9 to 11 digits",
    "12 to 19 digits", "more digits", "card checksum", "dotted quad", "ends like a local number", "groups of four",
    "one group", "plus first", "bracket first", "other marks", "double blank", "continues before", "continues behind",
    "blank and at sign", "a date", "only years", "points and blanks", "thousands")
_PHONE_MARKS, _SENTENCE_MARKS = frozenset(" ().+-"), frozenset(".,;:!?")


def _sums(values) -> np.ndarray:
    """Sums of all values before each place, so that a difference counts those of a span."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def span_features(text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of ``FEATURES`` for each span of ``text``: what is known of it as a whole and of the characters beside it.

    No span cuts a run of digits.
    """
    size = len(text)
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    is_digit = (chars >= 48) & (chars <= 57)
    letter = np.fromiter(map(str.isalpha, text), bool, size)
    space = np.fromiter(map(str.isspace, text), bool, size)
    apart = space | (chars >= _FIRST_UNSPACED)
    inside = lambda flags: (lambda sums: sums[ends] - sums[starts])(_sums(flags))
    digits, at_signs, dots = inside(is_digit), inside(chars == 64), inside(chars == 46)
    blanks, letters = inside(space), inside(letter)
    other_marks = inside(~is_digit & ~np.isin(chars, [ord(c) for c in _PHONE_MARKS]))

    # Runs of digits: their lengths and values, and which of them a span has.
    runs = [(m.start(), m[0]) for m in _DIGIT_RUNS.finditer(text)]
    places = np.array([place for place, _ in runs], dtype=np.int64)
    lengths = np.array([len(run) for _, run in runs] + [0, 0, 0], dtype=np.int64)
    values = np.array([int(run) if len(run) <= 4 else 10_000 for _, run in runs], dtype=np.int64)
    first, behind = np.searchsorted(places, starts), np.searchsorted(places, ends)
    groups = behind - first
    in_groups = lambda flags: (lambda sums: sums[behind] - sums[first])(_sums(flags))
    short, year = lengths[:-3] <= 3, (lengths[:-3] == 4) & (values >= 1900) & (values < 2100)
    month, day = (lengths[:-3] <= 2) & (values >= 1) & (values <= 12), (lengths[:-3] <= 2) & (values >= 1) & (values <= 31)
    # A year beside a month and a day, in the orders in use.
    date = np.zeros(len(runs), dtype=bool)
    if len(runs) > 2:
        date[:-2] = (year[:-2] & month[1:-1] & day[2:]) | (year[2:] & ((day[:-2] & month[1:-1]) | (month[:-2] & day[1:-1])))
    dates = _sums(date)
    has_date = (groups >= 3) & (dates[np.maximum(first, behind - 2)] > dates[first])

    # The checksum doubles every second digit from the last one on.
    digit = np.where(is_digit, chars - 48, 0)
    even = _sums(is_digit)[:-1] % 2 == 0
    doubled = digit * 2 - 9 * (digit > 4)
    before_end = (_sums(is_digit)[ends] - 1) % 2 == 0
    checksum = np.where(before_end, inside(np.where(even, digit, doubled)), inside(np.where(even, doubled, digit)))

    last_at = np.maximum.accumulate(np.where(chars == 64, np.arange(size), -1))[ends - 1]
    dots_before = _sums(chars == 46)
    domain = (at_signs == 1) & (dots_before[ends] > dots_before[last_at + 1]) & letter[ends - 1] & (
        letter[ends - 2] | (ends - 2 == last_at))
    end_lengths = [lengths[np.maximum(behind - i, 0)] for i in (3, 2, 1)]
    next_char = np.append(chars, 32)[ends]
    rows = np.stack([
        np.ones(len(starts), bool), at_signs > 0, letters > 0, domain,
        digits < 7, (digits == 7) | (digits == 8), (digits >= 9) & (digits <= 11), (digits >= 12) & (digits <= 19), digits > 19,
        (digits >= 12) & (checksum % 10 == 0),
        (groups == 4) & (dots == 3) & (ends - starts - digits == 3) & (in_groups(short & (values <= 255)) == 4),
        (groups >= 3) & (end_lengths[0] == 3) & (end_lengths[1] == 3) & (end_lengths[2] == 4),
        (groups > 0) & (in_groups(lengths[:-3] == 4) == groups), groups == 1,
        chars[starts] == 43, chars[starts] == 40, (letters == 0) & (other_marks > 0),
        _double_blanks(chars, starts, ends),
        (starts > 0) & ~apart[starts - 1],
        (ends < size) & ~np.append(apart, True)[ends] & ~np.isin(next_char, [ord(c) for c in _SENTENCE_MARKS]),
        (blanks > 0) & (at_signs > 0),
        has_date, (groups > 1) & (in_groups(year) == groups), (dots > 0) & (blanks > 0) & (at_signs == 0),
        (groups >= 3) & (blanks == groups - 1) & (lengths[first] <= 3) & (in_groups(lengths[:-3] == 3) == groups - (lengths[first] < 3))], axis=1)
    return rows.astype(float)


def _double_blanks(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether two blanks follow each other inside each span."""
    pairs = _sums((chars[:-1] == 32) & (chars[1:] == 32))
    return pairs[ends - 1] > pairs[starts]


def atoms(text: str, start: int, end: int) -> np.ndarray:
    """Where the words and single other characters of a region begin, and its end."""
    return np.array([m.start() for m in _ATOMS.finditer(text, start, end)] + [end])


def candidates(text: str, offsets: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last atom (exclusive) of every span to consider that ends with one of the atoms ``first`` to ``last``.

    Spans have at most ``MAX_ATOMS`` atoms, one of them with a digit or an @.
    They begin with a letter, a digit, a plus sign or an opening bracket, and end with a letter or a digit.
    """
    low = max(0, first - MAX_ATOMS)
    places = offsets[low:last + 1].tolist()
    begins = [text[a] for a in places[:-1]]
    closes = np.fromiter(map(str.isalnum, begins), bool, len(begins))
    opens = closes | np.fromiter((c in "+(" for c in begins), bool, len(begins))
    seeds = [_SEED.search(text, a, b) is not None for a, b in zip(places, places[1:])]
    seed = np.maximum.accumulate(np.where(seeds, np.arange(len(seeds)), -1))
    end = np.arange(first - low, last - low)
    start = end[:, None] - np.arange(MAX_ATOMS)[::-1]
    known = closes[end][:, None] & (start >= 0) & (start <= seed[end][:, None]) & opens[np.maximum(start, 0)]
    row, _ = np.nonzero(known)
    return start[known] + low, end[row] + low + 1


def features_of(text: str, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Features of the spans between atoms, computed from the part of the text that holds them."""
    if not len(starts):
        return np.empty((0, len(FEATURES)))
    starts, ends = offsets[starts], offsets[ends]
    low, high = max(0, int(starts.min()) - 1), int(ends.max()) + 1
    return span_features(text[low:high], starts - low, ends - low)


@dataclass
class Lattice:
    """The candidate spans of a region: atom positions, features, and edges between atoms."""

    offsets: np.ndarray
    edges: list[tuple[int, int]]
    features: np.ndarray

    @classmethod
    def of(cls, text: str, start: int, end: int) -> Lattice:
        offsets = atoms(text, start, end)
        edges = candidates(text, offsets, 0, len(offsets) - 1)
        return cls(offsets, list(zip(*(e.tolist() for e in edges))), features_of(text, offsets, *edges))


def best_spans(text: str, start: int, end: int, weights: np.ndarray) -> list[Span]:
    """The segmentation of a region with the highest score; atoms outside spans score 0.

    Spans are scored in blocks, and only those with a positive score are kept,
    so that memory follows the length of the region.
    """
    offsets = atoms(text, start, end)
    ending: dict[int, list[tuple[int, float, int]]] = {}
    for first in range(0, len(offsets) - 1, BLOCK_ATOMS):
        starts, ends = candidates(text, offsets, first, min(first + BLOCK_ATOMS, len(offsets) - 1))
        scores = features_of(text, offsets, starts, ends) @ weights
        kinds, scores = scores.argmax(axis=1), scores.max(axis=1)
        good = scores > 0
        for i, j, score, kind in zip(*(v[good].tolist() for v in (starts, ends, scores, kinds))):
            ending.setdefault(j, []).append((i, score, kind))
    if not ending:
        return []
    best, back = [0.0], [(-1, 0)]
    for j in range(1, len(offsets)):
        value, *edge = max([(best[j - 1], -1, 0), *((best[i] + score, i, kind) for i, score, kind in ending.get(j, ()))])
        best.append(value)
        back.append(tuple(edge))
    found, j = [], len(best) - 1
    while j > 0:
        i, kind = back[j]
        if i >= 0:
            found.append((int(offsets[i]), int(offsets[j]), KINDS[kind]))
        j = i if i >= 0 else j - 1
    return found[::-1]


def _expected(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """Probability of each span and kind over all segmentations, by forward and backward sums."""
    scores = lattice.features @ weights
    total = np.logaddexp.reduce(scores, axis=1).tolist()
    n = len(lattice.offsets)
    ahead, behind = [0.0] + [0.0] * (n - 1), [0.0] * n
    into: list[list] = [[] for _ in range(n)]
    out: list[list] = [[] for _ in range(n)]
    for (i, j), s in zip(lattice.edges, total):
        into[j].append((i, s))
        out[i].append((j, s))
    for j in range(1, n):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i, s in into[j])]) if into[j] else ahead[j - 1]
    for i in range(n - 2, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[j] + s for j, s in out[i])]) if out[i] else behind[i + 1]
    outside = np.array([ahead[i] + behind[j] for i, j in lattice.edges]) - ahead[-1]
    return np.exp(scores + outside[:, None])


def _rewritten(text: str, span: Span) -> Iterator[tuple[str, Span]]:
    """Other ways to write a matched span, with its place in the changed text."""
    start, end, kind = span
    value = text[start:end]
    forms = []
    if kind == "phone" and " " in value:
        forms = [value.partition(" ")[2], value.partition(" ")[2].replace("(", "").replace(") ", "-")]
    elif kind == "card":
        digits = _digits(value)
        forms = [".".join(digits[i:i + 4] for i in range(0, len(digits), 4))]
    for form in forms:
        yield text[max(0, start - 20):start] + form + text[end:end + 20], (min(20, start), min(20, start) + len(form), kind)


def fit(texts: list[str]) -> np.ndarray:
    """Span weights per kind that make the pattern matches of ``texts`` likely, by gradient steps."""
    examples: dict[str, list[Span]] = {}
    for text in texts:
        spans = pattern_spans(text)
        for start, end in regions(text):
            inside = [s for s in spans if start <= s[0] and s[1] <= end]
            low = max(0, start - 1)
            examples.setdefault(text[low:end + 1], [(s[0] - low, s[1] - low, s[2]) for s in inside])
            for span in inside:
                for changed, moved in _rewritten(text, span):
                    examples.setdefault(changed, [moved])
    for text in OTHER_NUMBERS:
        examples.setdefault(text, [])
    lattices, truths = [], []
    for text, spans in examples.items():
        for start, end in regions(text):
            lattice = Lattice.of(text, start, end)
            if lattice.edges:
                truth = np.zeros((len(lattice.edges), len(KINDS)))
                places = {(lattice.offsets[i], lattice.offsets[j]): e for e, (i, j) in enumerate(lattice.edges)}
                for a, b, kind in spans:
                    if (a, b) in places:
                        truth[places[a, b], KINDS.index(kind)] = 1
                lattices.append(lattice)
                truths.append(truth)
    weights = np.zeros((len(FEATURES), len(KINDS)))
    weights[0] = -3.0
    squares = np.zeros_like(weights)
    for _ in range(STEPS if lattices else 0):
        slope = -RIDGE * weights
        for lattice, truth in zip(lattices, truths):
            slope += lattice.features.T @ (truth - _expected(lattice, weights))
        squares += slope ** 2
        weights += 0.5 * slope / (np.sqrt(squares) + 1e-6)
    return weights


def sample_texts(docs: DataFrame, text: str = "text") -> list[str]:
    """At most ``SAMPLE_DOCUMENTS`` different texts with a digit or an @, chosen by a hash.

    Of a text of more than ``SAMPLE_CHARS`` characters, the surroundings of its
    first ``SAMPLE_PLACES`` numbers and signs are taken.
    """
    usable = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9]{2}|@")).withColumn("order", F.xxhash64("text"))
    # Hashes are chosen first, so that only the texts of the sample are shuffled.
    chosen = usable.select("order").distinct().orderBy("order").limit(SAMPLE_DOCUMENTS)
    sample = usable.join(F.broadcast(chosen), "order").groupBy("order").agg(F.min("text").alias("text"))
    places = F.slice(F.regexp_extract_all("text", F.lit(r"(?s)\S*(?:[0-9]{2}|@).{0,60}\S*"), F.lit(0)), 1, SAMPLE_PLACES)
    learnt = F.when(F.length("text") <= SAMPLE_CHARS, F.col("text")).otherwise(F.array_join(places, "\n"))
    return [row["text"] for row in sample.orderBy("order").select(learnt.alias("text")).toLocalIterator()]


def train(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Weights from a bounded sample of different texts."""
    return fit(sample_texts(docs, text))


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The pattern matches of a text, and the spans that the random field adds beside them."""
    base = pattern_spans(text)
    taken = bytearray(len(text))
    for start, end, _ in base:
        taken[start:end] = b"\1" * (end - start)
    added = []
    for start, end in regions(text):
        if taken.find(0, start, end) >= 0:
            added += [s for s in best_spans(text, start, end, weights) if taken.find(1, s[0], s[1]) < 0]
    return base, added


def find_personal_data(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` plus ``base`` and ``added``, arrays of ``kind:start:end`` in code points, ends exclusive.

    Null and empty texts have none.
    """
    def setup():
        def find(texts):
            found = [all_spans(t.decode(), weights) if t else ([], []) for t in texts]
            return [[[f"{k}:{a}:{b}" for a, b, k in spans] for spans in column] for column in zip(*found)]

        return find

    return with_text_columns(docs, text, "base array<string>, added array<string>", setup)


def mask_personal_data(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, such as ``[email]``."""
    def masked(value: bytes | None) -> str | None:
        if not value:
            return None if value is None else ""
        whole = value.decode()
        parts, done = [], 0
        for start, end, kind in sorted(sum(all_spans(whole, weights), [])):
            if start >= done:
                parts += [whole[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join(parts) + whole[done:]

    columns = [F.col(f"`{c}`") for c in docs.columns]
    return with_text_columns(docs, text, f"`{text}` string", lambda: lambda texts: [[masked(t) for t in texts]],
                             keep_text=False).select(*columns)
